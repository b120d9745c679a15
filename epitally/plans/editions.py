"""Replace dashboard tables without disrupting readers, using write-audit-publish.

Readers query four views with stable names. Each refresh writes a full snapshot (an *edition*) to
its own directory and database, and only then repoints each view with a single catalog call.
In-flight queries keep their files, and cached file listings never go stale. Old and failed editions
are retained until their owner deletes them.
"""

import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from epitally.plans.serving import publish_dashboard
from epitally.sources.catalog import create_database, point_view
from epitally.sources.files import FileSystem

LIVE_DATABASE = "epitally_live"


class EditionRejectedError(RuntimeError):
    """Raised when a new edition fails its audit. The previous edition remains published."""


def publish_edition(
    reports: DataFrame,
    out: str,
    as_of: date,
    *,
    database: str = LIVE_DATABASE,
    audit: Callable[[dict[str, DataFrame]], None] | None = None,
) -> dict[str, DataFrame]:
    """Write a new edition under ``out``, publish it, and return the four views by name.

    ``audit`` validates the new tables before they are published and can abort by raising. If a run
    fails at any point, each view still exposes one complete edition and a rerun needs no cleanup.
    """
    spark = reports.sparkSession
    fs = FileSystem(spark, out)
    edition_matches = (
        re.fullmatch(r"edition_(\d+)", name) for name in fs.children(out)
    )
    edition = f"edition_{max((int(match[1]) for match in edition_matches if match), default=0) + 1}"
    fs.make_folder(f"{out}/{edition}")
    tables = publish_dashboard(
        reports, f"{out}/{edition}", as_of, database=f"{database}_{edition}"
    )
    if audit:
        audit(tables)
    create_database(spark, database, out)
    for name in tables:
        point_view(spark, f"{database}.{name}", f"{database}_{edition}.{name}")
    return {name: spark.table(f"{database}.{name}") for name in tables}
