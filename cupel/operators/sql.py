"""Strict JSON decoding in DuckDB SQL, for the tests. Fields are read from the column ``doc``."""


def json_object(expr: str) -> str:
    """Return SQL that yields ``expr`` if it is exactly one JSON object, otherwise null."""
    return f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*\\{{') THEN {expr} END"


def json_text(path: str) -> str:
    """Return SQL that extracts a field as a string."""
    return f"json_extract_string(doc, '$.{path}')"


def json_number(path: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that extracts a field if it is a number that fits ``sql_type``, otherwise null."""
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    cast_expr = f"try_cast({json_text(path)} AS {sql_type})"
    return (
        f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN {cast_expr} END"
    )
