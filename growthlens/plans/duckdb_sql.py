"""DuckDB statements of what reports return, one ``<report>.sql`` file per report beside the report code
(in ``plans``, ``sources`` or ``streaming``).

Each file states, over the input tables registered as views under their
stored names, what one report returns. The tests run them in DuckDB and
compare with the Spark result. Timestamps are read in UTC.

Reports that start with ``-- uses: <names>`` read shared statements —
the merged, priced ledger (``priced_ledger.sql``) and the resolved profile
ids (``profile_ids.sql``); they are attached as common table expressions,
so each returned statement stands alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
PACKAGE_DIR = SQL_DIR.parent
REPORT_FOLDERS = ("plans", "sources", "streaming")

#: Shared statements that other files use but that are not reports themselves.
SHARED = ("priced_ledger", "profile_ids", "profile_ids_folded")


def _with_shared(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    names = [n.strip() for n in first.removeprefix("-- uses:").split(",")]
    ctes = ",\n".join(f"{n} AS (\n{(SQL_DIR / (n + '.sql')).read_text()}\n)" for n in names)
    lines = text.splitlines()[1:]
    comments = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    if body.upper().startswith("WITH "):
        return "\n".join(comments) + f"\nWITH {ctes},\n" + body[len("WITH "):]
    return "\n".join(comments) + f"\nWITH {ctes}\n" + body


#: The model build's row counts, as (model, materialized) in build order.
BUILT_MODELS = (
    ("download_attribution", "view"), ("onboarding_events", "view"), ("deposit_events", "view"),
    ("onboarding_journey", "view"), ("open_to_event_latency", "view"), ("customer_profile", "table"),
    ("card_accounts", "table"), ("transaction_ledger", "table"), ("time_to_first_deposit", "table"),
    ("retention_cohorts", "table"), ("cost_per_install", "table"),
)

#: Models whose row count is that of a shared statement.
COUNTED_AS = {"customer_profile": "profile_ids", "transaction_ledger": "priced_ledger"}


def _build_models(statements: dict[str, str]) -> str:
    """Row counts of every built model, from the statements of the models themselves."""
    parts = []
    for model, kind in BUILT_MODELS:
        source = COUNTED_AS.get(model)
        text = (SQL_DIR / f"{source}.sql").read_text() if source else statements[model]
        parts.append(f"SELECT '{model}' AS model, '{kind}' AS materialized, COUNT(*) AS row_count FROM (\n{text}\n)")
    return "-- Row counts of the built models.\n" + "\nUNION ALL\n".join(parts)


def duckdb_statements() -> dict[str, str]:
    """Report name -> DuckDB SQL text."""
    statements = {
        p.stem: _with_shared(p.read_text())
        for folder in REPORT_FOLDERS for p in sorted((PACKAGE_DIR / folder).glob("*.sql")) if p.stem not in SHARED
    }
    statements["build_models"] = _build_models(statements)
    return statements
