"""Synthetic edge-case tables covering ties, nulls, duplicates and unusual text."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from textwrap import wrap

from tests.helpers import mutate_sequence, random_bases

_rng = random.Random(7)
START = datetime(2021, 3, 13, 22, 30)

EARLY = random_bases(_rng, 100)
MIDDLE = mutate_sequence(_rng, EARLY, 6)
LATE = mutate_sequence(_rng, MIDDLE, 10)
NOVEL = mutate_sequence(_rng, EARLY, 25)
GENOME = random_bases(_rng, 700) + EARLY + random_bases(_rng, 700)


def substitute_bases(sequence: str, *positions: int) -> str:
    """Return the sequence with a different base at each of the given 1-based positions."""
    substitutions = {
        pos - 1: "CGTA"["ACGT".index(sequence[pos - 1])] for pos in positions
    }
    return "".join(
        substitutions.get(index, base) for index, base in enumerate(sequence)
    )


def _hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _format_fasta(
    header: str, sequence: str, width: int = 60, line_end: str = "\n"
) -> str:
    return line_end.join([header, *wrap(sequence, width), ""])


def _make_mutation_chain(initial_sequence: str, n_steps: int) -> list[str]:
    chain = [initial_sequence]
    for _ in range(n_steps):
        chain.append(mutate_sequence(_rng, chain[-1], _rng.randint(1, 2)))
    return chain


KNOWN_GENES = [
    ("k9", ">k9", EARLY, "alpha", date(2020, 2, 1)),
    ("k10", ">k10", MIDDLE, "beta", date(2021, 1, 1)),
    ("k2", None, LATE, "gamma", date(2023, 2, 15)),
    ("k3", ">same day", substitute_bases(LATE, 5), None, date(2023, 2, 15)),
    ("k4", ">copy", MIDDLE, "delta", None),
    ("k0", ">no sequence", None, "alpha", date(2019, 1, 1)),
    ("kz empty", ">empty", "", "alpha", None),
    ("ké/short", ">odd", "acgNRU-é😀ACGTACGT", "beta", date(2022, 1, 1)),
]

_SEQUENCES = [
    *[EARLY] * 9,
    *[NOVEL] * 3,
    *[substitute_bases(NOVEL, 3, 40, 70)] * 2,
    *[substitute_bases(EARLY, 10, 20, 30, 40, 50)] * 2,
    *[substitute_bases(EARLY, 10, 20, 30, 40, 50, 60)] * 2,
    *_make_mutation_chain(MIDDLE, 12),
    *_make_mutation_chain(LATE, 8),
    *[
        EARLY[:50] + "TTTGGG" + substitute_bases(EARLY, pos)[50:]
        for pos in (60, 70, 80)
    ],
    *[None, None, "", "", "A", "AC", "ca", "ACG", "😀", "😀é", "￿", "ß ACGT\n"],
    EARLY.lower(),
    LATE.replace("T", "U"),
    LATE[::-1].translate(str.maketrans("ACGT", "TGCA")),
    EARLY[:30] + "N" * 25 + EARLY[55:70] + "nn" + EARLY[72:],
    EARLY[:10] + "RYSWKMBDHV-?*" + EARLY[23:] + "U",
    "N" * 100,
    MIDDLE[20:65],
    random_bases(_rng, 150) + LATE + random_bases(_rng, 400),
    random_bases(_rng, 99),
    GENOME[:297],
    EARLY[:50] + LATE[50:],
]
_HOUR_OFFSETS = [0, 0, 6, 12, 18.001, 24.001, 3, 100, 100, 800, 806, 2000]
STAGED_SAMPLES = [
    (
        [f"s{n}", f"{n:03d}", f"plate {n}+%20", f"é{n}", f"😀{n}", f"￿{n}"][n % 6],
        None if n % 7 == 0 else f">sample {n}",
        sequence,
        [1, 1, 2, None, 1][n % 5],
        _hours_after_start(_HOUR_OFFSETS[n % len(_HOUR_OFFSETS)]),
    )
    for n, sequence in enumerate(_SEQUENCES)
]

_LOCATIONS = ["Northby", "Northby", "NORTHBY", " Süd ", "", None, "Northby"]
SAMPLE_METADATA = [
    (
        n,
        sample[0],
        None if n % 11 == 0 else date(2020, 12, 27) + timedelta(days=n * 5 % 70),
        _LOCATIONS[n % len(_LOCATIONS)],
        ["alpha", "beta", None, "gamma"][n // 3 % 4],
        sample[4] + timedelta(hours=[1, 336, -336, 336.001, -337][n % 5]),
    )
    for n, sample in enumerate(STAGED_SAMPLES)
    if n % 9 != 8
]
SAMPLE_METADATA += [
    *SAMPLE_METADATA[:4],
    (500, "001", date(2030, 1, 1), "Corrected", "omega", _hours_after_start(336)),
    (-1, "s6", date(2021, 1, 4), "Later, lower id", "alpha", _hours_after_start(900)),
    (502, "s12", None, None, None, _hours_after_start(5)),
    (503, "never staged", date(2021, 1, 3), "Northby", "alpha", START),
]

SAMPLE_REVISIONS = [
    (1, "s0", LATE, False, START),
    (1, "s0", LATE, False, START),
    (2, "001", LATE, False, _hours_after_start(-1)),
    (4, "s6", MIDDLE, False, _hours_after_start(50)),
    (3, "s6", LATE, False, _hours_after_start(50)),
    (5, "007", None, True, _hours_after_start(200)),
    (6, "007", LATE, False, _hours_after_start(150)),
    (7, "s12", EARLY, True, _hours_after_start(1)),
    (8, "s12", "", False, _hours_after_start(2)),
    (9, "s18", None, False, _hours_after_start(9000)),
    (10, "new", NOVEL, False, START),
    (11, "unknown", None, True, START),
    (12, "013", "é" + EARLY, True, _hours_after_start(-5)),
]

KNOWN_FILES = [
    ("k9.txt", _format_fasta(">k9 corrected", substitute_bases(EARLY, 10, 20))),
    ("k9.fa", _format_fasta(">k9 draft", EARLY)),
    ("k9.zip", ">one\nAC\n>two\nGT\n"),
    ("k11.v2.fasta", _format_fasta(">k11", NOVEL.lower(), 70, "\r\n")),
    ("k12", _format_fasta("no sign", LATE, 80, "\r")),
    ("k13.fa", ">only a header"),
    ("_notes.txt", ">hidden\nACGT\n"),
    ("empty.fa", ""),
    ("unreadable.fa", None),
]

_FILES = {
    "s0.fasta": _format_fasta(">s0", EARLY),
    "001.txt": _format_fasta(">resent", LATE, 70, "\r\n"),
    "007": _format_fasta(">no extension", substitute_bases(EARLY, 50), 80, "\r"),
    "b c.v1.FASTA": ">b\r\nacgt acgt\t\r\n\r\n \x0b\x0c\r\nTT",
    "p+q%20.fa": _format_fasta(">p é\tq", EARLY[1:]),
    "twice.fa": _format_fasta(">first", MIDDLE),
    "twice.txt": _format_fasta(">second", NOVEL),
    "twice.zz": ">x one\nAC\n\n>\ngt\n>x one\nAA\n>x\ttwo\n>x\nC C\n",
    "tied.fa": _format_fasta(">tied", EARLY),
    "repeat.fa": ">r\nAC\n>r\nGT\nAC\n>r",
    "header only.fa": ">h\n",
    "bare.txt": "ACGT\nTT\nACGT\n",
    "late header.txt": "junk\nmore\n>real\nAC\njunk\nGT\n",
    "blank first.fa": "\n>x\n\nACGT\n\n",
    "blank first 2.fa": "\nACGT\n\n",
    "newline.fa": "\n",
    "indented.fa": ">i\n >not a header\nßé😀  x\u0085\n",
    "trailing.": ">t\nNNNN-ryk\n",
    "long.fna": _format_fasta(">three longer", GENOME[:300]),
    "longer.fna": _format_fasta(">four longer", GENOME[:301]),
    f"{STAGED_SAMPLES[_SEQUENCES.index(None)][0]}.fa": ">stored as null\n",
    "_partial.fa": ">hidden\nA\n",
    ".swap": ">hidden\nA\n",
    "twice.zzz": "",
    "unreadable.fa": None,
}
SAMPLE_FILES = [
    (name, text, _hours_after_start(-(n // 2)))
    for n, (name, text) in enumerate(_FILES.items())
]

SAMPLE_LINES = [
    ("whole", 2, EARLY[60:], _hours_after_start(1)),
    ("gap", 1, LATE[:60], START),
    ("corrected", 1, "TTTT", _hours_after_start(-1)),
    ("opens a gap", 1, MIDDLE[:60], START),
    ("untitled", 1, "AAAA", START),
    ("untitled", 2, None, START),
    ("corrected", 2, f" {LATE[60:].lower()}\t", START),
    ("corrected", 1, LATE[:60], _hours_after_start(2)),
    ("gap", 3, "ACGT", START),
    ("untitled", 1, "CCCC", START),
    ("untitled", 2, "", _hours_after_start(3)),
    ("from zero", 0, "AC", START),
    ("from zero", 2, "é😀ß", START),
    *[("many", n, EARLY[9 * n - 9 : 9 * n], START) for n in range(12, 0, -1)],
    ("whole", 1, EARLY[:60], START),
    ("whole", 1, EARLY[:60], START),
    ("corrected", 1, "GGGG", _hours_after_start(1)),
    ("opens a gap", 5, "A", START),
    ("blank", 1, None, START),
    ("far", 2_000_000_000, "ACGT", START),
    ("far", -3, "ACGT", START),
]

KNOWN_GENOMES = [
    ("g2", GENOME, date(2020, 2, 1)),
    ("g1", substitute_bases(GENOME, 100, 200, 300, 400, 500), date(2023, 2, 15)),
    ("g0", None, date(2019, 1, 1)),
    ("g3", "ACGT", None),
]
_GENOMES = {
    "one step": substitute_bases(GENOME, 100),
    "two steps": substitute_bases(GENOME, 100, 200),
    "copy": substitute_bases(GENOME, 100, 200),
    "four steps": substitute_bases(GENOME, 100, 200, 300, 400)[30:],
    "side branch": substitute_bases(GENOME, 11, 100, 1490),
    "g1": substitute_bases(GENOME, 11, 100, 750, 1490),
    "masked": substitute_bases(GENOME, 100, 200)[:900] + "N" * 200 + GENOME[1100:],
    "cut short": substitute_bases(GENOME, 100, 200, 300)[:400],
    "lower": GENOME.lower(),
    "unrelated": random_bases(_rng, 1400),
    "tiny": "é",
    "empty": "",
    "missing": None,
}
SAMPLE_GENOMES = [(seq_id, sequence, 1, START) for seq_id, sequence in _GENOMES.items()]

_RECORD = """LOCUS       T1
     source          1..36
                     /country="Süd, Upper"
                     /collection_date="{day}"
     CDS             1..24
                     /gene="skipped"
                     /gene="one"
                     /translation="MKTA
                     {tail}"
     CDS             25..36
                     /translation="MGG"
                     /gene="two"
                     /translation="MGG"
                     /gene="two"
                     /translation="MGG"
ORIGIN      acgt
        1 acgtacgtac gtnné
       21 TT
//
"""
KNOWN_RECORDS = [
    ("b.gb", _RECORD.format(day="2020-02-01", tail="YIA")),
    ("a.gb", _RECORD.format(day="2023-02-15", tail="YLA")),
    ("c.gb", None),
]
SAMPLE_RECORDS = [
    ("r1.gb", _RECORD.format(day="2020-02-29", tail="YIA")),
    ("r1.txt", _RECORD.format(day="2021-02-29", tail="YIA").replace("\n", "\r\n")),
    ("r2.v1.gb", _RECORD.format(day="2021-03", tail="yia").replace("\n", "\r")),
    ("r3", _RECORD.format(day="2021-3-04", tail="YWA")),
    ("r4.gb", _RECORD.format(day="2021-03-04 ", tail="YI").replace("//", " //")),
    ("cut.gb", _RECORD.format(day="2021-03-04", tail="YIA").split("YIA")[0]),
    ("bare.gb", "ORIGIN\n//"),
    ("twice.gb", "//\n ORIGIN\naa\nORIGINAL\ncc\nORIGIN\ngg\n//x\nORIGIN\ntt\n//\n\n"),
    (
        "wrapped.gb",
        '/country="a\nb" /country="" /gene="" /translation=" " /TRANSLATION="x"',
    ),
    ("empty.gb", ""),
    ("unreadable.gb", None),
]

TABLES = {
    "known_files": KNOWN_FILES,
    "known_genes": KNOWN_GENES,
    "known_genomes": KNOWN_GENOMES,
    "known_records": KNOWN_RECORDS,
    "sample_files": SAMPLE_FILES,
    "sample_genomes": SAMPLE_GENOMES,
    "sample_lines": SAMPLE_LINES,
    "sample_metadata": SAMPLE_METADATA,
    "sample_records": SAMPLE_RECORDS,
    "sample_revisions": SAMPLE_REVISIONS,
    "staged_samples": STAGED_SAMPLES,
}
