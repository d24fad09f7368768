"""End-to-end pipeline from source CSV files to clean tables, a report and a rating model."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import cleaning
from cinelake.plans import catalog, ingest, models
from cinelake.session import run_in_parallel
from cinelake.sources.storage import fresh_folder, resolve_output_path, scratch, store


@scratch()
def analyze_clean_tables(
    spark: SparkSession,
    clean_dir: str,
    report_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a rating model, and write the catalog report with a model metrics section.

    ``clean_dir`` contains the clean tables written by a daily run or :func:`delivery_to_analysis`.
    """
    catalog_report, model_metrics, baseline_metrics = run_in_parallel(
        spark,
        lambda: catalog.catalog_report(spark, clean_dir, report_dir),
        lambda: models.rating_model_run(spark, clean_dir, model_dir),
        lambda: models.rating_errors(spark, clean_dir),
    )
    comparison = model_metrics.join(
        baseline_metrics.selectExpr("fold AS label", "rmse AS baseline_rmse"),
        "label",
        "left",
    )
    model_section = comparison.selectExpr(
        "'model' AS section",
        "label",
        "n_ratings AS n",
        "rmse",
        "mae",
        "baseline_rmse",
        "estimate",
    )
    report = catalog_report.unionByName(model_section, allowMissingColumns=True)
    return store(report, resolve_output_path(spark, report_dir, "analysis_report"))


@scratch()
def delivery_to_analysis(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str | None = None,
    report_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rebuild the clean tables from the source files, then build the report and train the model."""
    clean_dir = clean_dir or fresh_folder(spark)
    movies = cleaning.clean_movies(
        ingest.assign_record_numbers(ingest.read_movie_records(spark, data_dir))
    )
    ratings = cleaning.clean_ratings(ingest.read_rating_records(spark, data_dir))
    ingest.publish_clean_tables(movies, ratings, clean_dir)
    return analyze_clean_tables(spark, clean_dir, report_dir, model_dir)
