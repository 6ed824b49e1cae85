"""Text formats of alert messages and report exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsense.functions.columns import utc_text

# Separators of an alert message: "<description> - Valeur: <value>, Seuil: <threshold>".
VALUE_LABEL = " - Valeur: "
THRESHOLD_LABEL = ", Seuil: "

# Display labels of the dashboard, code -> label.
SEVERITY_LABELS = {"HIGH": "Critique", "MEDIUM": "Moyenne", "LOW": "Faible"}
ALERT_STATUS_LABELS = {"open": "Ouverte", "ack": "Acquittée", "closed": "Fermée"}
PRIORITY_LABELS = {"HIGH": "Haute", "MEDIUM": "Moyenne", "LOW": "Basse"}
WORK_ORDER_STATUS_LABELS = {"open": "Ouvert", "in_progress": "En cours", "done": "Terminé",
                            "cancelled": "Annulé"}
UNASSIGNED_LABEL = "Non assigné"
MISSING_DATE = "-"
DAY_FIRST = "dd/MM/yyyy HH:mm"


def two_decimals(v: Column) -> Column:
    """Round half up to cents, then print exactly two decimals."""
    # Doubles of this size have no cents left to round.
    return F.format_string("%.2f", F.when(F.abs(v) < 1e15, F.floor(v * 100 + 0.5) / 100).otherwise(v))


def shortest_decimal(v: Column) -> Column:
    """Shortest round-trip decimal with at least one fractional digit, never in E notation."""
    s = v.cast("string")
    sign = F.when(s.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(s, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
    power = F.substring_index(s, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.lit(400))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def alert_message(description: Column, value: Column, threshold: Column) -> Column:
    return F.concat(description, F.lit(VALUE_LABEL), two_decimals(value),
                    F.lit(THRESHOLD_LABEL), shortest_decimal(threshold))


def label(c: Column, mapping: dict[str, str]) -> Column:
    """Map codes to labels exactly; any other value, null included, stays itself."""
    out = None
    for code, text in mapping.items():
        out = (F.when(c == code, F.lit(text)) if out is None else out.when(c == code, F.lit(text)))
    return out.otherwise(c)


def day_first(ts: Column) -> Column:
    return F.coalesce(utc_text(ts, DAY_FIRST), F.lit(MISSING_DATE))
