"""Brute-force reference queries in DuckDB SQL, run against a `documents` view."""

from importlib.resources import files


def load_statement(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
