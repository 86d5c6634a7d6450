"""Text expressions: alert labels, safe ids and the text form of lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_HEADLINE = "No headline"
NO_SENT = "N/A"
NO_ALERTS = "No alerts"
LABEL_SEPARATOR = "; "

# Prefixes of the failure texts a lookup stores in place of alert labels.
FAILURE_PREFIXES = ("Error: ", "HTTPError: ", "URLError: ", "Exception: ")


def alert_label(headline: Column, sent: Column) -> Column:
    """``<headline> (sent: <sent>)`` with defaults for missing or null parts;
    texts are used exactly as received."""
    return F.concat(
        F.coalesce(headline, F.lit(NO_HEADLINE)),
        F.lit(" (sent: "),
        F.coalesce(sent, F.lit(NO_SENT)),
        F.lit(")"),
    )


def safe_id(alert_id: Column) -> Column:
    """Slashes and backslashes become underscores; everything else is kept."""
    return F.translate(alert_id, "/\\", "__")
