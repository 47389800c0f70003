"""Tooth location: clean raw piece, surfaces and sector into warehouse values.

A location is (piece, faces, sector).  Piece is a tooth number or
``Sin pieza``; faces is the sorted set of surface letters or ``Sin caras``;
sector is one of the six sextants or ``Sin sector``.  Tests are case-sensitive
and letters means ASCII letters.  Everything is a Spark expression over the
line's own columns, so normalizing needs no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuspide.functions.cleaning import col_

NO_PIECE = "Sin pieza"
NO_FACES = "Sin caras"
NO_SECTOR = "Sin sector"

# Sextants of the mouth, in the order their members are numbered.
SECTORS = ("SA", "SD", "SI", "IA", "ID", "II")

# A bare sextant number typed in the piece field, and its sextant.
SECTOR_BY_NUMBER = {"1": "SD", "2": "SA", "3": "SI", "4": "ID", "5": "IA", "6": "II"}

# Misspelt sextants and what they stand for; any other text passes unchanged.
SECTOR_ALIASES = {
    "DS": "SD",
    "AS": "SA",
    "SM": "SA",
    "MS": "SA",
    "IS": "SI",
    "DI": "ID",
    "AI": "IA",
    "IM": "IA",
    "MI": "IA",
}

# Tooth surfaces, in alphabetical order.
SURFACES = "DILMOPV"


def legal_teeth() -> list[int]:
    """FDI tooth numbers: quadrants 1-4 hold teeth 1-8, quadrants 5-8 hold 1-5, plus 99."""
    permanent = [q * 10 + t for q in range(1, 5) for t in range(1, 9)]
    primary = [q * 10 + t for q in range(5, 9) for t in range(1, 6)]
    return permanent + primary + [99]


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[key]


def _sector_number(c: Column) -> Column:
    """Whether the text is a number from 1 to 6 (a cast would raise and catch an error for every other text)."""
    return c.rlike(r"\A0*[1-6]\z")


def _all_letters(c: Column) -> Column:
    return c.rlike(r"\A[A-Za-z]+\z")


def sector_alias(c: Column) -> Column:
    """The sextant a misspelt sector stands for; other text unchanged."""
    return F.coalesce(_lookup(SECTOR_ALIASES, c), c)


def normalize_piece(piece: str | Column) -> Column:
    """Tooth number, or ``Sin pieza`` for blank, letters or a sextant number 1-6."""
    p = F.trim(col_(piece))
    return (
        F.when(p.isNull() | (p == ""), F.lit(NO_PIECE))
        .when(_all_letters(p), F.lit(NO_PIECE))
        .when(_sector_number(p), F.lit(NO_PIECE))
        .otherwise(p)
    )


def normalize_faces(faces: str | Column) -> Column:
    """Distinct surface characters sorted by code point, or ``Sin caras`` when blank."""
    f = F.trim(col_(faces))
    chars = F.array_join(F.sort_array(F.array_distinct(F.split(f, ""))), "")
    return F.when(f.isNull() | (f == ""), F.lit(NO_FACES)).otherwise(chars)


def normalize_sector(piece: str | Column, sector: str | Column) -> Column:
    """Sextant from the piece field (a number 1-6 or letters) or else the sector field."""
    p = F.trim(col_(piece))
    s = F.trim(col_(sector))
    return (
        F.when(
            _sector_number(p),
            F.coalesce(_lookup(SECTOR_BY_NUMBER, p), F.lit(NO_SECTOR)),
        )
        .when(_all_letters(p), sector_alias(p))
        .when(p.isNotNull() & (p != ""), F.lit(NO_SECTOR))
        .when(s.isNull() | (s == ""), F.lit(NO_SECTOR))
        .otherwise(sector_alias(s))
    )


def tooth_location(
    piece: str | Column = "tooth_piece",
    faces: str | Column = "tooth_face",
    sector: str | Column = "tooth_sector",
) -> list[Column]:
    """The three normalized columns ``piece``, ``faces``, ``sector``."""
    return [
        normalize_piece(piece).alias("piece"),
        normalize_faces(faces).alias("faces"),
        normalize_sector(piece, sector).alias("sector"),
    ]
