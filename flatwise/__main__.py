"""Run the price study: `python -m flatwise settings.json`."""

import argparse

from flatwise.plans.study import run_study
from flatwise.runtime.session import build_session
from flatwise.settings import StudySettings


def main(argv: list[str] | None = None) -> None:
    """Load the settings file given on the command line, run the study and show model metrics."""
    parser = argparse.ArgumentParser(
        prog="flatwise", description="Run the price study."
    )
    parser.add_argument(
        "settings", help="a JSON file with at least input_path and output_dir"
    )
    settings = StudySettings.from_file(parser.parse_args(argv).settings)
    run_study(build_session(), settings).orderBy("rmse_test").show(truncate=False)


if __name__ == "__main__":
    main()
