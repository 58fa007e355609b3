"""Ready-made batch jobs over a folder of the application's tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Tables are
read from ``<tables_dir>/<name>.parquet``; anything a job writes goes to a
fresh folder under the session's shared folder (see ``adrank.session``).
The run parameters default to :mod:`adrank.plans.defaults`.
"""

from importlib import resources


def sql_text(name: str) -> str:
    """Text of ``plans/sql/<name>.sql``: a plain-SQL statement of what a job
    returns, over views named after the tables, used to check the job."""
    return resources.files("adrank.plans").joinpath("sql", f"{name}.sql").read_text()
