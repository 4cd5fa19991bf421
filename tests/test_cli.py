import os
import tempfile

from tabwright.__main__ import main


def test_clean_job_from_command_line(spark, sf):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "clean")
    path = main(["clean", "--input", f"{sf}/block_groups.parquet", "--output", out, "--exact"])
    assert spark.read.parquet(path).count() == spark.read.parquet(f"{sf}/block_groups.parquet").count()
    assert spark.read.parquet(f"{out}/cleaning_state").where("kind = 'fill'").count() == 1


def test_score_job_from_command_line(spark, sf):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "scored")
    main(["score", "--input", sf, "--output", out])
    from tabwright.plans.scoring import quarantine_path, scored_path

    scored = spark.read.parquet(scored_path(out)).count() + spark.read.parquet(quarantine_path(out)).count()
    assert scored == spark.read.parquet(f"{sf}/score_requests.parquet").select("request_id").distinct().count()
