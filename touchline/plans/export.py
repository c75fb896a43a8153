"""Export one year's group standings and scorer leaderboards."""

from pyspark.sql import DataFrame

from touchline.operators import serving
from touchline.operators.marts import STANDINGS_METRICS
from touchline.sources.exports import Report, write_export


def export_year(
    standings: DataFrame, top_scorers: DataFrame, year: int, root: str, file_format: str
) -> None:
    """Export each competition's standings and top scorers reports for ``year``."""
    reports = {
        f"standings_{year}": Report(
            serving.standings_for_year(standings, year),
            order="row_no",
            fields=["group", "position", "team", *STANDINGS_METRICS],
        ),
        f"scorers_{year}": Report(
            serving.scorers_for_year(top_scorers, year),
            order="rank",
            fields=["rank", "player", "team", "goals"],
        ),
    }
    write_export(reports, root, file_format)
