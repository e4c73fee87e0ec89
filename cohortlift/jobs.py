"""Entry points: each job reads the wallet app's tables from a data folder
(``<data_dir>/<table>.parquet``) and returns its result as a DataFrame.

Jobs whose purpose includes writing (ingestion, merges, cohort builds, streams,
training) take an output folder; their ``(spark, data_dir)`` forms write into a
fresh folder under the session's shared checkpoint folder and return what was
written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.columns import feature_roles as feature_roles_of
from cohortlift.columns import resolve_roles
from cohortlift.ml.explain import explain_scores as explanation_of
from cohortlift.ml.model import CohortModel, ModelSettings, split_counts
from cohortlift.ml.model import feature_importance as importance_of
from cohortlift.ml.prep import feature_array, fit_fill_values, impute_median, impute_mode, one_hot_long
from cohortlift.operators import approx, categories, drift, quality, sampling, synthetic
from cohortlift.plans import cohort as cb
from cohortlift.plans import backtest, conversions, feeds, forecast, late_changes, merge, offers, selection
from cohortlift.plans import training as tr
from cohortlift.session import is_directory, new_work_path
from cohortlift.sources.sinks import write_partitions, write_report
from cohortlift.sources.tables import (
    COHORT_TRAIN_SCHEMA,
    distinct_cohort,
    read_cohort,
    read_table,
    table_path,
)
from cohortlift.streaming import jobs as streams
from cohortlift.streaming import lapses, scoring

KEYS = ["user_id", "cohort_recharge_date"]
TRAIN_DAYS = (dt.date(2026, 1, 5), dt.date(2026, 1, 18))
SCORE_DAY = dt.date(2026, 1, 27)
LIVE_DAYS = (dt.date(2026, 1, 26), dt.date(2026, 1, 31))
BACKTEST_DAYS = (dt.date(2025, 12, 30), dt.date(2026, 1, 6), dt.date(2026, 1, 13), dt.date(2026, 1, 20))


# --------------------------------------------------------------------------- shared inputs

def _success(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.successful_recharges(read_table(spark, data_dir, "recharges"))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.load_user_profiles(read_table(spark, data_dir, "app_users"),
                                    read_table(spark, data_dir, "campaigns"))


def _cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cb.cohort_recharge_features(_success(spark, data_dir), read_table(spark, data_dir, "offers"))


# --------------------------------------------------------------------------- feeds

def ingest_recharges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean top-up table partitioned by day plus a quarantine of rejected rows."""
    out_dir = out_dir or new_work_path(spark, "ingest_recharges")
    raw = read_table(spark, data_dir, "recharges")
    feeds.ingest_recharges(raw, f"{out_dir}/clean", f"{out_dir}/quarantine")
    # without a valid row there is no file to take the columns from
    schema = feeds.clean_recharges(raw).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/clean").select(*feeds.RECHARGE_COLUMNS)


def merge_recharge_updates_into(spark: SparkSession, raw: DataFrame, state_root: str,
                                until: dt.datetime | None = None) -> DataFrame:
    """Upsert the feed rows ingested since the last run into the current-state
    table under ``state_root`` (see :mod:`cohortlift.plans.merge`)."""
    state = merge.merge_into(spark, raw, state_root, until)
    if state is None:
        return spark.createDataFrame([], feeds.recharge_state(raw.limit(0)).schema)
    return state


def merge_recharge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    state_root = new_work_path(spark, "merge_recharge_updates")
    return merge_recharge_updates_into(spark, read_table(spark, data_dir, "recharges"), state_root)


def load_user_profiles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The user dimension, overwritten at ``out_path`` (a fresh work folder by default)."""
    out_path = out_path or new_work_path(spark, "user_profiles")
    _profiles(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.session_summary(read_table(spark, data_dir, "app_events"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.late_arrival_report(read_table(spark, data_dir, "recharges"),
                                     read_table(spark, data_dir, "app_events"))


def user_recharge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.user_recharge_summary(feeds.recharge_state(read_table(spark, data_dir, "recharges")))


def daily_recharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.daily_recharge_totals(_success(spark, data_dir), _profiles(spark, data_dir))


def offer_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.offer_usage_daily(_success(spark, data_dir), read_table(spark, data_dir, "offers"))


def notification_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily notification clicks and the top-ups that they led to within a day."""
    return conversions.notification_conversions(_success(spark, data_dir), read_table(spark, data_dir, "app_events"))


def approx_distinct_rechargers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "recharges")
    ok = raw.where(feeds.norm_text("status") == "success").select(
        F.to_date("recharge_ts").alias("recharge_date"), "user_id")
    return approx.approx_distinct_by(ok, "recharge_date", "user_id", "users")


# --------------------------------------------------------------------------- cohort build

def cohort_recharge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort_rows(spark, data_dir)


def cohort_engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cb.cohort_engagement_features(_cohort_rows(spark, data_dir).select(*KEYS),
                                         read_table(spark, data_dir, "app_events"))


def cohort_consultation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cb.cohort_consultation_features(_cohort_rows(spark, data_dir).select(*KEYS),
                                           read_table(spark, data_dir, "consultations"))


def cohort_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cb.cohort_profile_features(_cohort_rows(spark, data_dir).select(*KEYS), _profiles(spark, data_dir))


def label_future_recharge(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    raw = read_table(spark, data_dir, "recharges")
    return cb.label_future_recharge(_cohort_rows(spark, data_dir), cb.feed_last_day(raw), window_days)


def cohort_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "recharges")
    return cb.cohort_repeat_rates(_cohort_rows(spark, data_dir), cb.feed_last_day(raw))


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "recharges")
    return cb.cohort_retention_curve(_cohort_rows(spark, data_dir), cb.feed_last_day(raw))


def recharge_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users still waiting to top up again, by days since the last top-up and acquisition source."""
    raw = read_table(spark, data_dir, "recharges")
    return cb.recharge_survival(_cohort_rows(spark, data_dir), _profiles(spark, data_dir), cb.feed_last_day(raw))


def cohort_late_changes(spark: SparkSession, data_dir: str, first_day: dt.date = TRAIN_DAYS[0],
                        last_day: dt.date = TRAIN_DAYS[1]) -> DataFrame:
    """Cohort rows that differ from what the nightly scoring saw, because rows arrived later."""
    return late_changes.cohort_late_changes(
        read_table(spark, data_dir, "recharges"), read_table(spark, data_dir, "offers"),
        _events_around(spark, data_dir, first_day, last_day), read_table(spark, data_dir, "consultations"),
        _profiles(spark, data_dir), first_day, last_day)


def _build(spark: SparkSession, data_dir: str, first_day, last_day, label_days: int | None) -> DataFrame:
    return _cohort_of(spark, data_dir, _success(spark, data_dir), first_day, last_day, label_days)


def _cohort_of(spark: SparkSession, data_dir: str, success: DataFrame, first_day, last_day,
               label_days: int | None) -> DataFrame:
    """The cohort rows that these successful top-ups make, with features from the other feeds."""
    return cb.build_cohort(success, read_table(spark, data_dir, "recharges"), read_table(spark, data_dir, "offers"),
                           _events_around(spark, data_dir, first_day, last_day),
                           read_table(spark, data_dir, "consultations"), _profiles(spark, data_dir),
                           first_day, last_day, label_days)


def _events_around(spark: SparkSession, data_dir: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The app events that features of these cohort days can use: from seven days before on."""
    ts = F.col("event_ts")
    return read_table(spark, data_dir, "app_events").where(
        (ts >= F.lit(first_day - dt.timedelta(days=7)).cast("timestamp_ntz"))
        & (ts < F.lit(last_day + dt.timedelta(days=1)).cast("timestamp_ntz")))


def _written_days(spark: SparkSession, out_path: str) -> set:
    try:
        return {r[0] for r in spark.read.parquet(out_path).select("cohort_recharge_date").distinct().collect()}
    except AnalysisException:
        return set()


def build_labelled_cohort_into(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str,
                               first_day: dt.date = TRAIN_DAYS[0], last_day: dt.date = TRAIN_DAYS[1],
                               label_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Build and write the labelled cohort, one day partition at a time.

    A day is built once its label window has closed.  Days already written are
    skipped, so a restart resumes at the first day not yet written; the missing days are computed once (checkpointed) and written
    day by day, each replacing only its own partition.  The written cohort is
    then validated and rejected rows go to ``quarantine_path``.  Returns the
    cohort and the rejected rows; training must not use a cohort with any.
    """
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    # until its label window has closed a day would hold positives only
    last_seen = read_table(spark, data_dir, "recharges").agg(F.max(F.to_date("recharge_ts"))).first()[0]
    closed = last_seen - dt.timedelta(days=label_days) if last_seen else dt.date.min
    written = _written_days(spark, out_path)
    todo = [d for d in days if d not in written and d <= closed]
    if todo:
        built = _build(spark, data_dir, min(todo), max(todo), label_days)
        built = built.where(F.col("cohort_recharge_date").isin(todo)).checkpoint(eager=True)
        for day in todo:
            write_partitions(built.where(F.col("cohort_recharge_date") == F.lit(day)), out_path,
                             "cohort_recharge_date", "user_id")
    cohort = (spark.read.schema(COHORT_TRAIN_SCHEMA).parquet(out_path)
              .where((F.col("cohort_recharge_date") >= F.lit(first_day)) & (F.col("cohort_recharge_date") <= F.lit(last_day)))
              .select(*COHORT_TRAIN_SCHEMA.fieldNames()))
    rejected = quality.validate_cohort(cohort)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return cohort, spark.read.parquet(quarantine_path)


def build_labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_path(spark, "labelled_cohort")
    cohort, _ = build_labelled_cohort_into(spark, data_dir, f"{out}/cohort", f"{out}/quarantine")
    return cohort


def build_training_cohort_into(spark: SparkSession, data_dir: str, out_dir: str, first_day: dt.date = TRAIN_DAYS[0],
                               last_day: dt.date = TRAIN_DAYS[1], label_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Build the labelled cohort under ``out_dir``: all rows in ``cohort``, rejected ones with their
    reasons in ``quarantine``, and the others, which a model may learn from, in ``accepted``.
    Returns the accepted and the rejected rows."""
    cohort, rejected = build_labelled_cohort_into(spark, data_dir, f"{out_dir}/cohort", f"{out_dir}/quarantine",
                                                  first_day, last_day, label_days)
    quality.accepted_rows(cohort, rejected).write.mode("overwrite").parquet(f"{out_dir}/accepted")
    return spark.read.schema(COHORT_TRAIN_SCHEMA).parquet(f"{out_dir}/accepted"), rejected


def build_prediction_cohort_into(spark: SparkSession, data_dir: str, out_path: str,
                                 day: dt.date = SCORE_DAY) -> DataFrame:
    """Build the unlabelled cohort of ``day`` and overwrite it at ``out_path``."""
    _build(spark, data_dir, day, day, None).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def build_prediction_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_prediction_cohort_into(spark, data_dir, new_work_path(spark, "prediction_cohort"))


# --------------------------------------------------------------------------- streams

def _stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream one table from: the table's own
    folder when it is a folder of part files, else its single file in ``data_dir``."""
    path = table_path(data_dir, table)
    if is_directory(spark, path):
        return path, None
    return data_dir, f"{table}.parquet"


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str, str]:
    root = new_work_path(spark, name)
    return f"{root}/out", f"{root}/landing", f"{root}/checkpoint"


def ingest_app_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _, ckpt = _stream_dirs(spark, "app_events_stream")
    source, glob = _stream_source(spark, data_dir, "app_events")
    q = streams.run_event_ingest(spark, source, out, ckpt, file_glob=glob)
    q.awaitTermination()
    return streams.read_event_table(spark, out)


def stream_user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, landing, ckpt = _stream_dirs(spark, "user_event_counts")
    source, glob = _stream_source(spark, data_dir, "app_events")
    streams.run_user_event_counts(spark, source, out, landing, ckpt, file_glob=glob).awaitTermination()
    return spark.read.parquet(out).select("user_id", "event_date", "events", "sessions", "app_launches",
                                          "notification_clicks")


def stream_hourly_recharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out, landing, ckpt = _stream_dirs(spark, "hourly_recharge_totals")
    source, glob = _stream_source(spark, data_dir, "recharges")
    streams.run_hourly_recharge_totals(spark, source, out, landing, ckpt, file_glob=glob).awaitTermination()
    return streams.read_hourly_totals(spark, out)


def stream_daily_cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    out, landing, ckpt = _stream_dirs(spark, "daily_cohort_members")
    source, glob = _stream_source(spark, data_dir, "recharges")
    streams.run_daily_cohort_members(spark, source, out, landing, ckpt, file_glob=glob).awaitTermination()
    return streams.read_daily_members(spark, out)


def stream_lapsed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time that a user went 14 days without a successful top-up, and when they came back."""
    out = new_work_path(spark, "lapsed_users")
    source, glob = _stream_source(spark, data_dir, "recharges")
    lapses.run_success_changes(spark, source, out, f"{out}-checkpoint/changes", file_glob=glob).awaitTermination()
    lapses.run_user_lapses(spark, out, f"{out}-checkpoint/gaps").awaitTermination()
    return lapses.read_lapsed_users(spark, out)


def stream_score_rechargers(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            first_day: dt.date = LIVE_DAYS[0], last_day: dt.date = LIVE_DAYS[1],
                            settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Users scored as their top-ups arrive, with the model saved at ``model_path``; without one,
    :func:`score_built_cohort` trains it first, on days whose labels end before ``first_day``."""
    out = new_work_path(spark, "live_scores")
    if model_path is None:
        score_built_cohort(spark, data_dir, f"{out}-training", settings)
        model_path = f"{out}-training/model"

    def build_rows(success: DataFrame) -> DataFrame:
        return _cohort_of(spark, data_dir, success, first_day, last_day, None)

    source, glob = _stream_source(spark, data_dir, "recharges")
    scoring.run_live_scores(spark, source, out, f"{out}-checkpoint", CohortModel.load(spark, model_path), build_rows,
                            first_day, last_day, file_glob=glob).awaitTermination()
    return scoring.read_live_scores(spark, out)


# --------------------------------------------------------------------------- cohort exports

def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_cohort(spark, data_dir, "cohort_train")


def read_cohort_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cohort(spark, table_path(data_dir, "cohort_train"))


def validate_cohort(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rejected rows of the labelled export with reasons, written to the quarantine."""
    quarantine_path = quarantine_path or new_work_path(spark, "cohort_quarantine")
    quality.validate_cohort(read_table(spark, data_dir, "cohort_train")).write.mode("overwrite") \
        .parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def cohort_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cohort_column_quality(read_table(spark, data_dir, "cohort_train"))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_roles_of(read_table(spark, data_dir, "cohort_train"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(_train_rows(spark, data_dir)).select(*KEYS, "future_recharged", "split")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.balanced_weights(_train_rows(spark, data_dir)).select(*KEYS, "future_recharged", "weight")


def impute_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir)
    return impute_median(rows, resolve_roles(rows.schema).numeric)


def impute_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir)
    return impute_mode(rows, resolve_roles(rows.schema).categorical)


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir)
    return approx.approx_median_fill(rows, resolve_roles(rows.schema).numeric)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir)
    return categories.top_categories(rows, resolve_roles(rows.schema).categorical)


def collapse_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir)
    return categories.collapse_categories(rows, resolve_roles(rows.schema).categorical, KEYS)


def label_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir)
    return categories.label_rate_by_segment(rows, resolve_roles(rows.schema).categorical, "future_recharged")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir)
    fills = fit_fill_values(rows, resolve_roles(rows.schema))
    return one_hot_long(distinct_cohort(spark, data_dir, "cohort_score"), fills, KEYS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir)
    fills = fit_fill_values(rows, resolve_roles(rows.schema))
    return distinct_cohort(spark, data_dir, "cohort_score").select(*KEYS, feature_array(fills).alias("features"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every model feature between the labelled cohort and the cohort to score."""
    rows = _train_rows(spark, data_dir)
    roles = resolve_roles(rows.schema)
    return drift.feature_drift(rows, distinct_cohort(spark, data_dir, "cohort_score"),
                               roles.numeric, roles.categorical)


def generate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_cohort(spark, data_dir, "cohort_score")
    return synthetic.generate_labels(rows).select(*KEYS, "p", "future_recharged")


# --------------------------------------------------------------------------- model

def fit_model(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Description of the fitted model: one row per vector slot with its source
    feature, kind, numeric fill value and how many tree nodes split on it."""
    model = tr.training_run_for(spark, data_dir, settings).model
    counts = split_counts(model)
    rows = [(i, slot, feature, kind, model.fills.get(feature), int(counts.get(i, 0)))
            for i, (slot, feature, kind) in enumerate(model.slot_sources())]
    return spark.createDataFrame(rows, "slot int, encoded string, feature string, kind string, "
                                       "fill_value string, splits long")


def predict_scores(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    run = tr.training_run_for(spark, data_dir, settings)
    scored = run.model.score(tr.distinct_clean(read_table(spark, data_dir, "cohort_score")))
    return scored.select(*KEYS, tr.SCORE)


def feature_importance(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    return importance_of(tr.training_run_for(spark, data_dir, settings).model)


def model_metrics(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings(),
                  report_dir: str | None = None) -> DataFrame:
    """The Model_Metrics report table, also written under ``report_dir``."""
    run = tr.training_run_for(spark, data_dir, settings)
    metrics = tr.model_metrics(run, tr.distinct_clean(read_table(spark, data_dir, "cohort_score"))).persist()
    write_report({"Model_Metrics": metrics}, report_dir or new_work_path(spark, "reports"))
    return metrics


def train_and_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     settings: ModelSettings = ModelSettings()) -> DataFrame:
    out_dir = out_dir or new_work_path(spark, "train_and_report")
    run = tr.training_run_for(spark, data_dir, settings)
    return tr.train_and_report(None, read_table(spark, data_dir, "cohort_score"), out_dir, settings, run=run)


def score_built_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       settings: ModelSettings = ModelSettings()) -> DataFrame:
    """From the raw feeds to a ranked audience: build the labelled cohort, train on its accepted
    rows, and score and rank the users of the latest cohort day.  All that is built and written
    lies under ``out_dir``."""
    out_dir = out_dir or new_work_path(spark, "score_built_cohort")
    accepted, _ = build_training_cohort_into(spark, data_dir, f"{out_dir}/training")
    to_score = build_prediction_cohort_into(spark, data_dir, f"{out_dir}/to_score")
    return tr.train_and_report(accepted, to_score, out_dir, settings)


def score_cohort(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    root = new_work_path(spark, "score_cohort")
    tr.training_run_for(spark, data_dir, settings).model.save(f"{root}/model")
    return tr.score_cohort(spark, f"{root}/model", read_table(spark, data_dir, "cohort_score"),
                           out_path=f"{root}/ranked_users")


def save_and_load_model(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Scores of the model in memory and of the same model reloaded from disk in
    a new session, side by side."""
    root = new_work_path(spark, "saved_model")
    model = tr.training_run_for(spark, data_dir, settings).model
    model.save(root)
    fresh = spark.newSession()
    reloaded = CohortModel.load(fresh, root)
    rows = tr.distinct_clean(read_table(spark, data_dir, "cohort_score"))
    before = model.score(rows, "score_before")
    both = reloaded.score(before, "score_after")
    return both.select(*KEYS, "score_before", "score_after")


def campaign_audience(spark: SparkSession, data_dir: str, pct: float = 10,
                      settings: ModelSettings = ModelSettings()) -> DataFrame:
    """The campaign audience: the model trained on the labelled cohort scores
    the new cohort, and the best ``pct`` percent are returned, best first."""
    run = tr.training_run_for(spark, data_dir, settings)
    predicted = run.model.score(tr.distinct_clean(read_table(spark, data_dir, "cohort_score")))
    ranked = tr.rank_scored(predicted.select(*KEYS, tr.SCORE), KEYS)
    return tr.top_slice(ranked, pct).orderBy("score_rank").select(*KEYS, tr.SCORE, "score_decile")


def explain_scores(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """How much each feature raised or lowered the score of each user to score."""
    run = tr.training_run_for(spark, data_dir, settings)
    rows = tr.distinct_clean(read_table(spark, data_dir, "cohort_score"))
    return explanation_of(run.model, rows, KEYS, run.roles.features)


def forecast_campaign_volume(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Users expected to top up again, per score decile of the held-out split and of the cohort to score."""
    run = tr.training_run_for(spark, data_dir, settings)
    return forecast.forecast_campaign_volume(run, tr.distinct_clean(read_table(spark, data_dir, "cohort_score")))


def select_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                 settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Compare four model types on the labelled cohort and save the best one for ``score_cohort``."""
    model_path = model_path or new_work_path(spark, "selected_model")
    return selection.select_model(read_table(spark, data_dir, "cohort_train"), model_path, settings=settings)


def offer_response(spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """How users with and without a coupon or promo return, among users who are equally likely to."""
    return offers.offer_response(read_table(spark, data_dir, "cohort_train"), settings=settings)


def backtest_cohort_days(spark: SparkSession, data_dir: str, days: tuple[dt.date, ...] = BACKTEST_DAYS,
                         settings: ModelSettings = ModelSettings(), label_days: int = 7) -> DataFrame:
    """How well the weekly scoring would have done on past days, built from the raw feeds."""
    last_seen = read_table(spark, data_dir, "recharges").agg(F.max(F.to_date("recharge_ts"))).first()[0]
    # until its label window has closed a day can't be judged
    closed = [d for d in days if last_seen and d + dt.timedelta(days=label_days) <= last_seen]
    if not closed:
        return spark.createDataFrame([], backtest.RESULT)
    first = backtest.training_days(min(closed), label_days)[0]
    cohort = _build(spark, data_dir, first, max(closed), label_days).checkpoint(eager=True)
    return backtest.backtest_cohort_days(cohort, closed, label_days, settings)
