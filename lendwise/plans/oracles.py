"""Reference SQL by query name, gathered from the ``*_sql`` modules."""

from lendwise.plans import extract_sql, score_sql, state_sql


def _collect() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (extract_sql, score_sql, state_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
                out[name[: -len("_SQL")].lower()] = value
    return out


REFERENCE_SQL: dict[str, str] = _collect()
