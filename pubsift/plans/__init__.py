"""Ready-made jobs and reports over a folder of the deployment's tables.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds
one Parquet table per name (see :mod:`pubsift.sources.tables`), and returns
a DataFrame.  Jobs that write tables write below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Plain SQL stating what the report ``name`` returns, over the tables as views.

    It is written for DuckDB and serves as an independent check of the
    Spark plan; it is not used to run anything.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
