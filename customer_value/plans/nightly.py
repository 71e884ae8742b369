"""The nightly customer-value run: ingest, score, model and write every report table.

``run_nightly`` is the scheduled job: it writes the current version of all order lines and the
readable payments (quarantining the others), validates the snapshot, scores both segment
schemes, reuses the saved value model unless asked to retrain, and writes each report as a
Parquet table below ``out_dir``, in the order of ``ORDER_BY``. The reports read the tables
that the run has just written, and several are written at a time: most of their Spark jobs
are too small to keep a cluster busy alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.operators import payments as pay
from customer_value.operators import snapshot as snap
from customer_value.plans import approx, billing, clustering, lifetime, model, orders, payments, reports, snapshot
from customer_value.session import scratch_path
from customer_value.sources import read_table, table_path, write_csv, write_table

AS_OF = "2026-03-01"
REPORTS_AT_A_TIME = 6
#: Reports that fit a model in many small steps begin first, so that the others fill the time beside them.
LONGEST = ["next_year_value_forecast", "bgnbd_holdout_check", "kmeans_k_selection", "bgnbd_fit"]

# Report tables of the run: name -> job of (spark, base_dir).
REPORTS = {
    "order_rfm_metrics": orders.order_rfm_metrics,
    "rfm_order_segment_summary": orders.rfm_order_segment_summary,
    "top_rfm_customers": orders.top_rfm_customers,
    "order_quality_report": orders.order_quality_report,
    "rfm_snapshot_summary": snapshot.rfm_snapshot_summary,
    "snapshot_segment_actions": snapshot.snapshot_segment_actions,
    "snapshot_plan_distribution": snapshot.snapshot_plan_distribution,
    "snapshot_segment_by_plan": snapshot.snapshot_segment_by_plan,
    "snapshot_segment_drift": snapshot.snapshot_segment_drift,
    "customer_table_profile": snapshot.customer_table_profile,
    "build_account_snapshot": snapshot.build_account_snapshot,
    "payment_quality_report": payments.payment_quality_report,
    "clv_feature_table": payments.clv_feature_table,
    "payment_gap_profile": payments.payment_gap_profile,
    "tier_changes": payments.tier_changes,
    "actual_value_tiers": payments.actual_value_tiers,
    "bgnbd_fit": lifetime.bgnbd_fit,
    "bgnbd_forecast": lifetime.bgnbd_forecast,
    "bgnbd_holdout_check": lifetime.bgnbd_holdout_check,
    "gamma_gamma_fit": lifetime.gamma_gamma_fit,
    "gamma_gamma_spend": lifetime.gamma_gamma_spend,
    "probabilistic_value_fixed": lifetime.probabilistic_value_fixed,
    "probabilistic_value": lifetime.probabilistic_value,
    "segment_monthly_revenue": reports.segment_monthly_revenue,
    "value_tier_by_segment": reports.value_tier_by_segment,
    "rfm_segment_migration": reports.rfm_segment_migration,
    "rfm_segment_history": reports.rfm_segment_history,
    "customer_segment_spells": reports.customer_segment_spells,
    "contact_effect_by_segment": reports.contact_effect_by_segment,
    "segment_transition_value": reports.segment_transition_value,
    "cohort_value_curve": reports.cohort_value_curve,
    "customer_revenue_deciles": reports.customer_revenue_deciles,
    "segment_revenue_concentration": reports.segment_revenue_concentration,
    "order_segment_by_plan": reports.order_segment_by_plan,
    "segment_value_profile": reports.segment_value_profile,
    "account_priorities": reports.account_priorities,
    "reallocate_budget": reports.reallocate_budget,
    "upsell_candidates": reports.upsell_candidates,
    "winback_audience": reports.winback_audience,
    "winback_rate_by_segment": reports.winback_rate_by_segment,
    "campaign_response_by_segment": reports.campaign_response_by_segment,
    "customer_value_profile": reports.customer_value_profile,
    "payments_in_nok": billing.payments_in_nok,
    "clv_features_in_nok": billing.clv_features_in_nok,
    "revenue_retention_bridge": billing.revenue_retention_bridge,
    "retention_spend_return": billing.retention_spend_return,
    "retention_contact_plan": billing.retention_contact_plan,
    "rfm_clusters": clustering.rfm_clusters,
    "cluster_silhouette": clustering.cluster_silhouette,
    "kmeans_k_selection": clustering.kmeans_k_selection,
    "cluster_profile": clustering.cluster_profile,
    "cluster_segment_agreement": clustering.cluster_segment_agreement,
    "clv_holdout_calibration": model.clv_holdout_calibration,
    "next_year_forecast_error": model.next_year_forecast_error,
    "next_year_value_forecast": model.next_year_value_forecast,
    "approx_rfm_scores": approx.approx_rfm_scores,
    "approx_monthly_active_customers": approx.approx_monthly_active_customers,
    "approx_monetary_quantiles_by_segment": approx.approx_monetary_quantiles_by_segment,
}


#: The order in which each table is written; a minus stands for descending. Others are in order of customer_id.
ORDER_BY = {
    "rfm_order_scoring": "-rfm_weighted_score customer_id",
    "rfm_order_segment_summary": "-total_revenue rfm_segment",
    "top_rfm_customers": "position",
    "order_quality_report": "load_date",
    "rfm_snapshot_summary": "-total_revenue segment",
    "snapshot_segment_actions": "-pct_revenue segment",
    "snapshot_plan_distribution": "-customers plan_type",
    "snapshot_segment_by_plan": "plan -customers segment",
    "snapshot_segment_drift": "-customers_after segment",
    "customer_table_profile": "table_name",
    "payment_quality_report": "receipt_date",
    "tier_changes": "changed_at payment_id",
    "actual_value_tiers": "-mean_value",
    "bgnbd_fit": "",
    "bgnbd_holdout_check": "frequency_band",
    "gamma_gamma_fit": "",
    "probabilistic_value_fixed": "value_rank",
    "probabilistic_value": "value_rank",
    "segment_monthly_revenue": "month -revenue rfm_segment",
    "value_tier_by_segment": "rfm_segment -value_total value_tier",
    "rfm_segment_migration": "from_segment -customers to_segment",
    "rfm_segment_history": "as_of -revenue rfm_segment",
    "customer_segment_spells": "customer_id valid_from",
    "contact_effect_by_segment": "-difference rfm_segment",
    "payments_in_nok": "payment_id",
    "revenue_retention_bridge": "period_start",
    "retention_spend_return": "-return_on_cost rfm_segment",
    "retention_contact_plan": "contact_rank",
    "segment_transition_value": "from_segment -next_revenue to_segment",
    "cohort_value_curve": "cohort_month month_number",
    "customer_revenue_deciles": "decile",
    "segment_revenue_concentration": "position",
    "order_segment_by_plan": "plan_type -revenue rfm_segment",
    "segment_value_profile": "-revenue_pct rfm_segment",
    "reallocate_budget": "-new_budget segment",
    "upsell_candidates": "value_rank",
    "winback_audience": "-expected_value_12m customer_id",
    "winback_rate_by_segment": "campaign_code -winback_rate segment",
    "campaign_response_by_segment": "channel -contacts segment",
    "cluster_silhouette": "cluster",
    "kmeans_k_selection": "k",
    "cluster_profile": "cluster",
    "cluster_segment_agreement": "cluster -customers rfm_segment",
    "approx_monthly_active_customers": "month",
    "approx_monetary_quantiles_by_segment": "rfm_segment",
    "current_order_lines": "order_id line_no",
    "payments_clean": "customer_id transaction_date payment_id",
    "payments_quarantine": "payment_id",
    "clv_model_training": "",
    "clv_prediction": "-predicted_clv_12m customer_id",
    "clv_top_customers": "position",
    "clv_tier_distribution": "-customers clv_tier",
    "clv_feature_importance": "-importance feature",
    "clv_holdout_calibration": "mean_predicted",
    "next_year_forecast_error": "",
    "next_year_value_forecast": "-predicted_next_12m customer_id",
}


def report_order(name: str) -> list[Column]:
    return [F.col(term[1:]).desc() if term.startswith("-") else F.col(term).asc()
            for term in ORDER_BY.get(name, "customer_id").split()]


def run_nightly(spark: SparkSession, base_dir: str, out_dir: str, model_path: str | None = None,
                retrain: bool = False) -> DataFrame:
    """Run every step and write its tables below ``out_dir``; return (table, path, rows)."""
    out = out_dir.rstrip("/")
    written: list[tuple[str, str]] = []

    def emit(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        write_table(df, path, order_by=report_order(name))
        written.append((name, path))
        return spark.read.parquet(path)

    # Ingest: the current version of each order line, readable payments, and a valid snapshot.
    lines = emit("current_order_lines", orders.current_order_lines(spark, base_dir))
    accepted, rejected = pay.split_payments(read_table(spark, base_dir, "payments"))
    emit("payments_quarantine", rejected)
    clean = emit("payments_clean", accepted)
    valid, bad = snap.split_valid_snapshot(read_table(spark, base_dir, "account_snapshot"), AS_OF)
    emit("snapshot_quarantine", bad)
    emit("snapshot_clean", valid)

    with (orders.CURRENT_LINES.using(spark, table_path(base_dir, "shop_orders"), (), lines),
          payments.CLEAN_PAYMENTS.using(spark, table_path(base_dir, "payments"), (), clean)):
        # Segments of both schemes.
        emit("rfm_order_scoring", orders.rfm_order_scoring(spark, base_dir))
        write_csv(snapshot.scored_snapshot(spark, base_dir), f"{out}/rfm_snapshot_scoring_csv")
        written.append(("rfm_snapshot_scoring_csv", f"{out}/rfm_snapshot_scoring_csv"))

        def value_model_tables() -> None:
            # Reuse the saved model unless asked to retrain.
            value_model = model.load_or_train(spark, base_dir, model_path, retrain)
            emit("clv_model_training", value_model.evaluate(model.holdout(spark, base_dir)))
            preds = emit("clv_prediction", model.predictions(value_model, spark, base_dir))
            emit("clv_top_customers", model.top_predicted(preds))
            emit("clv_tier_distribution", model.tier_distribution(preds))
            emit("clv_feature_importance", value_model.feature_importance(spark))

        with ThreadPoolExecutor(REPORTS_AT_A_TIME) as pool:
            tables = [pool.submit(value_model_tables)]
            tables += [pool.submit(lambda name=name: emit(name, REPORTS[name](spark, base_dir)))
                       for name in [*LONGEST, *(n for n in REPORTS if n not in LONGEST)]]
            try:
                for table in tables:
                    table.result()
            except BaseException:
                pool.shutdown(cancel_futures=True)
                raise

    counts = [(name, path, spark.read.parquet(path).count()) if not name.endswith("_csv")
              else (name, path, spark.read.option("header", True).csv(path).count())
              for name, path in written]
    return spark.createDataFrame(counts, "table_name string, path string, rows bigint")


def nightly_customer_value_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly run into a fresh folder below the checkpoint root; lists the tables written."""
    work = scratch_path(spark, "nightly")
    return run_nightly(spark, base_dir, f"{work}/tables", f"{work}/value_model", retrain=False)
