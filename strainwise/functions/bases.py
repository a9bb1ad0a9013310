"""Nucleotide codes and column expressions for DNA sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_like, replace, reverse, translate

from strainwise.functions.text import ascii_upper

BASES = "ACGT"

# Maps each IUPAC nucleotide code to the bases it represents.
IUPAC_CODES = {
    "A": "A",
    "C": "C",
    "G": "G",
    "T": "T",
    "U": "T",
    "R": "AG",
    "Y": "CT",
    "S": "CG",
    "W": "AT",
    "K": "GT",
    "M": "AC",
    "B": "CGT",
    "D": "AGT",
    "H": "ACT",
    "V": "ACG",
    "N": "ACGT",
}


def normalize_dna(sequence: Column) -> Column:
    """Convert a sequence to uppercase and replace U with T."""
    return replace(ascii_upper(sequence), lit("U"), lit("T"))


def reverse_complement(dna: Column | str) -> Column:
    """Return the reverse complement of uppercase DNA. Characters with no complement are kept."""
    return translate(reverse(dna), "ATCGRYKMBVDH", "TAGCYRMKVBHD")


def is_unambiguous_dna(sequence: Column | str) -> Column:
    """Check whether a sequence is non-empty and contains only uppercase A, C, G and T."""
    return regexp_like(sequence, lit(rf"\A[{BASES}]+\z"))
