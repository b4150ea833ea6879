"""Small builders for the DuckDB statements that state what queries return.

NaN is tested through the value's text: DuckDB 2.0 folds ``isnan`` over
Parquet scans wrongly in some expressions, while the text test is exact.
"""


def is_nan(x: str) -> str:
    return f"(lower(CAST({x} AS VARCHAR)) = 'nan')"


def present(x: str) -> str:
    """x with NaN turned into NULL."""
    return f"(CASE WHEN {is_nan(x)} THEN NULL ELSE {x} END)"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {is_nan(x)})"
