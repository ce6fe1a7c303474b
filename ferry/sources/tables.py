"""Helpers that open a set of source tables as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ferry.catalog import TABLES, TableSpec
from ferry.functions.normalize import normalize
from ferry.sources.files import ParquetSource


def present(source: ParquetSource, names=TABLES) -> dict[str, DataFrame]:
    """Every named table that exists, read with all its stored columns."""
    return {n: source.read(n) for n in names if source.exists(n)}


def described(source: ParquetSource, specs: dict[str, TableSpec]) -> dict[str, DataFrame]:
    """Every described table that exists, read by its descriptor column list."""
    return {n: source.scan(s) for n, s in specs.items() if source.exists(n)}


def normalized(source: ParquetSource, specs: dict[str, TableSpec]) -> dict[str, DataFrame]:
    """Every described table that exists, normalised as the parity copy writes it."""
    return {n: normalize(source.scan(s), s) for n, s in specs.items() if source.exists(n)}
