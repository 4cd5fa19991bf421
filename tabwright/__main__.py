"""Command-line entry: run one writing job with explicit input and output locations.

    python -m tabwright clean     --input <block_groups parquet> --output <folder> [--exact]
    python -m tabwright csv-clean --input <folder of CSV files>  --output <folder>
    python -m tabwright describe  --input <clean parquet>        --output <folder>
    python -m tabwright train     --input <folder of tables>     --output <folder>
    python -m tabwright evaluate  --input <folder of tables>     --output <folder>
    python -m tabwright score     --input <folder of tables>     --output <folder> [--cap]

The same module runs under ``spark-submit``; the session comes from the submitting environment
(``spark.checkpoint.dir`` must name shared storage on a cluster).
"""

from __future__ import annotations

import argparse

from tabwright.plans import clean, model, scoring
from tabwright.session import build_session


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["clean", "csv-clean", "describe", "train", "evaluate", "score"])
    parser.add_argument("--input", required=True, help="input table, folder of tables or folder of CSV files")
    parser.add_argument("--output", required=True, help="output folder (must not exist yet)")
    parser.add_argument("--exact", action="store_true", help="clean: exact quartiles instead of 1%% rank error")
    parser.add_argument("--cap", action="store_true", help="score: clamp features to the model's fences")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"tabwright-{args.job}")
    if args.job == "clean":
        return clean.run_clean_job(spark, args.input, args.output, None if args.exact else 0.01)
    if args.job == "csv-clean":
        return clean.run_csv_files_job(spark, args.input, args.output)
    if args.job == "describe":
        return clean.run_describe_job(spark, args.input, args.output)
    if args.job == "train":
        return model.run_train_job(spark, args.input, args.output)
    if args.job == "evaluate":
        return model.run_evaluation_job(spark, args.input, args.output)
    return scoring.run_score_job(
        spark, f"{args.input}/score_requests.parquet", f"{args.input}/saved_models.parquet",
        f"{args.input}/proximity_codes.parquet", args.output, cap=args.cap,
    )


if __name__ == "__main__":
    print(main())
