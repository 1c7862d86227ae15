"""Small helpers for writing the DuckDB statements of the jobs."""


def rounded(expr: str, places: int) -> str:
    """Half-away-from-zero rounding of a double through a decimal, as Spark rounds doubles."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {places}) AS DOUBLE)"
