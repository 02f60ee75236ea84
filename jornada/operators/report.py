"""The four-part hours report (detail, summary, weekly, monthly) as DataFrames.

Two profiles exist, matching the two report layouts users know:

* ``app`` — break deducted twice; detail keeps the week label; the grand
  total counts rows with unreadable dates; six summary statistics; period
  totals rounded to two decimals.
* ``script`` — break deducted once; detail without the week; only dated rows
  count; four summary statistics; period totals as summed.

Every table carries the grouping columns ``by`` so one job produces one report
per employee (or per any other key) at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada.functions import periods
from jornada.operators import records, stats

DATASETS = ("detail", "summary", "weekly", "monthly")


@dataclass(frozen=True)
class Profile:
    name: str
    hours: str                  # "app" or "net"
    detail_sheet: str
    keep_week: bool
    round_totals: bool


# Sheet names and layouts of the two report profiles.
APP = Profile("app", "app", "Detalhes", keep_week=True, round_totals=True)
SCRIPT = Profile("script", "net", "Dados PSC", keep_week=False, round_totals=False)
PROFILES = {"app": APP, "script": SCRIPT}

# Sheet names shared by both profiles, after the detail sheet.
SUMMARY_SHEET, WEEKLY_SHEET, MONTHLY_SHEET = "Resumo", "Totais Semanais", "Totais Mensais"

# Column headers of the exported sheets.
DETAIL_HEADERS = ("Data", "Entrada", "Início Intervalo", "Fim Intervalo", "Saída", "Horas/Dia")
WEEK_HEADER, MONTH_HEADER, TOTAL_HEADER = "Semana", "Mês/Ano", "Total Horas"
SUMMARY_HEADERS = ("Estatística", "Valor")


def report_tables(days_all: DataFrame, by: Sequence[str], profile: Profile) -> dict[str, DataFrame]:
    """Build the four report tables from current rows (dated or not).

    ``days_all`` comes from :func:`jornada.operators.records.punch_days` with
    ``dated_only=False`` and the profile's hours formula.
    """
    by = list(by)
    dated = days_all.filter(F.col("work_date").isNotNull())
    detail_cols = [
        *by, "source", "row_no", "work_date",
        periods.display_date("work_date").alias("data"), *records.PUNCH_TEXTS, "hours",
    ]
    if profile.keep_week:
        detail_cols.append(periods.week_label(periods.week_start("work_date")).alias("semana"))
    detail = dated.select(*detail_cols)
    if profile is APP:
        summary = stats.summary_table_app(days_all, by)
    else:
        summary = stats.summary_table_script(dated, by)
    weekly = stats.weekly_totals(dated, by).select(*by, "week_start", "week_label", "total_hours")
    monthly = stats.monthly_totals(dated, by).select(*by, "month_label", "total_hours")
    if profile.round_totals:
        weekly = weekly.withColumn("total_hours", F.round("total_hours", 2))
        monthly = monthly.withColumn("total_hours", F.round("total_hours", 2))
    return {"detail": detail, "summary": summary, "weekly": weekly, "monthly": monthly}
