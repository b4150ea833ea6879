import os

from loanlens.__main__ import main


def test_cli_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "weekdays")
    main(["weekday_ranking", sf0001, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{sf0001}/loan_applications.parquet").select("weekday_appr_process_start").distinct().count()
