"""Building every table and model from the raw inputs with one command, resumable after a stop."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from roomtide.defaults import HISTORY_END, TRAIN_CUTOFF
from roomtide.operators.grouping import top_n_per_group
from roomtide.operators.quality import passing_grades
from roomtide.plans.cancellations import cancellation_train
from roomtide.plans.data_quality import QUALITY_REPORT, quality_report
from roomtide.plans.distillation import teacher_dataset_build
from roomtide.plans.forecasts import ablation_study, forecast_train
from roomtide.plans.kpis import daily_kpis_build
from roomtide.plans.offers import recommender_fit
from roomtide.sources.scratch import create_local_df
from roomtide.sources.workspace import Workspace

__all__ = ["bootstrap", "bootstrap_run"]

log = logging.getLogger(__name__)

JOURNAL_TABLE = "bootstrap_journal"
_JOURNAL_SCHEMA = (
    "stage_no int, stage string, attempt int, status string, stored_rows bigint"
)

# The stages in order. All of them share one store, from which later ones read what earlier ones built.
UNGATED_STAGES = (daily_kpis_build, quality_report)
STAGES = (
    *UNGATED_STAGES,
    forecast_train,
    cancellation_train,
    recommender_fit,
    ablation_study,
    teacher_dataset_build,
)


def bootstrap(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    last_day: date = HISTORY_END,
    cutoff: date = TRAIN_CUTOFF,
    stop_after: int = len(STAGES),
    with_ablation: bool = False,
    with_teacher_dataset: bool = False,
) -> DataFrame:
    """Run the stages that are not finished yet, and return each stage's latest journal entry.

    A stage counts as finished only once its entry is in the journal, which follows all its outputs. Data
    that fails the quality gate blocks every later stage. A stage that fails is journalled and ends the run.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    journal = workspace.table(JOURNAL_TABLE)
    entries = journal.read().collect() if journal.exists() else []
    finished = {entry.stage for entry in entries if entry.status == "done"}
    attempt = max((entry.attempt for entry in entries), default=0) + 1
    switched_on = {
        ablation_study: with_ablation,
        teacher_dataset_build: with_teacher_dataset,
    }
    parameters = {
        daily_kpis_build: {"last_day": last_day},
        forecast_train: {"cutoff": cutoff},
    }

    def note(stage_no: int, status: str, stored_rows: int = 0) -> None:
        entry = (stage_no, STAGES[stage_no - 1].__name__, attempt, status, stored_rows)
        log.info("Stage %d, %s, attempt %d: %s, %d rows", *entry)
        journal.append(create_local_df(spark, [entry], _JOURNAL_SCHEMA))

    for stage_no, stage in enumerate(STAGES[:stop_after], start=1):
        if stage.__name__ in finished or not switched_on.get(stage, True):
            continue
        if (
            stage not in UNGATED_STAGES
            and workspace.table(QUALITY_REPORT).read().first().grade
            not in passing_grades()
        ):
            note(stage_no, "blocked")
            continue
        try:
            stored_rows = stage(
                spark, data_dir, store_dir, **parameters.get(stage, {})
            ).count()
        except Exception:
            note(stage_no, "failed")
            raise
        note(stage_no, "done", stored_rows)
    return top_n_per_group(journal.read(), ["stage_no"], [desc("attempt")], 1).drop(
        "rank_no"
    )


def bootstrap_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Bootstrap in two attempts: the first stops after the quality report and the second resumes there."""
    store_dir = Workspace(spark, data_dir, store_dir).store_dir
    bootstrap(spark, data_dir, store_dir, stop_after=len(UNGATED_STAGES))
    return bootstrap(spark, data_dir, store_dir)
