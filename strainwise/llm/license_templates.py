"""Text templates for common public licenses and license notices, by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and the keywords that a similar passage must contain to count as a match."""

    license: str
    key_words: str
    text: str


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License"""

# (SPDX identifier, license variant, version)
_GNU_LICENSES = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def _gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for license_id, variant, version in _GNU_LICENSES:
        name, keywords = (
            f"GNU {variant} General Public License",
            f"GNU {variant} {version}",
        )
        notice = f"licensed under the {name}, version {version}"
        header = _GNU_HEADER.format(name=name, version=version)
        templates += [
            LicenseTemplate(license_id, keywords, text) for text in (notice, header)
        ]
    return templates


def _creative_commons_templates() -> list[LicenseTemplate]:
    templates = []
    for code in _CC_LICENSES:
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        templates += [
            LicenseTemplate(
                f"CC-{code}-4.0", f"CC {code} 4", f"Licensed under CC {code} 4.0"
            ),
            LicenseTemplate(
                f"CC-{code}-4.0",
                f"{terms} 4",
                f"Creative Commons {terms} 4.0 International",
            ),
        ]
    return templates


TEMPLATES = (
    LicenseTemplate("MIT", "sublicense", _MIT),
    LicenseTemplate("MIT", "MIT License", "Released under the MIT License"),
    LicenseTemplate("ISC", "fee", _ISC),
    LicenseTemplate("BSD-2-Clause", "binary", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", "endorse", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    LicenseTemplate("Apache-2.0", "Apache 2", _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", "Apache 2", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("MPL-2.0", "Mozilla 2", _MPL_HEADER),
    LicenseTemplate("Unlicense", "unencumbered", _UNLICENSE),
    *_gnu_templates(),
    *_creative_commons_templates(),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "all rights reserved", "All rights reserved"
    ),
)
