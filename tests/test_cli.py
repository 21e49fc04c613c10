import json
from pathlib import Path

import pytest

from tallymill.catalog import entry_points
from tallymill.cli import build_parser, main
from tallymill.sinks.outputs import OutputFolder
from tests.support import one


def test_every_entry_point_has_a_subcommand_with_help(capsys):
    parser = build_parser()
    for name in entry_points():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_readme_lists_every_entry_point():
    readme = Path(__file__).parent.with_name("README.md").read_text()
    assert [name for name in entry_points() if f"`{name}`" not in readme] == []


def test_runs_job_with_options_and_lists_its_datasets(spark, company, output, capsys):
    company.deal(1, amount="300")
    main(
        [
            "deal_report_job",
            "--data-dir",
            company.save(),
            "--output",
            output,
            "--quota",
            "200",
            "--as-of",
            "2026-06-01",
        ]
    )
    assert one(OutputFolder(spark, output).read("summary"))["coverage"] == 1.5
    capsys.readouterr()
    main(["datasets", "--output", output])
    dataset_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert dataset_paths.keys() == {
        "summary",
        "stage_funnel",
        "deal_aging",
        "rep_scorecard",
    }
    assert all(Path(path).is_dir() for path in dataset_paths.values())


def test_query_accepts_policy_file_and_writes_csv(spark, company, output, tmp_path):
    company.bill("Marketing", "2026-04", 50)
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"sales_department_names": ["marketing"]}))
    main(
        [
            "sm_spend",
            "--data-dir",
            company.save(),
            "--output",
            output,
            "--file-format",
            "csv",
            "--policy",
            f"@{policy_path}",
        ]
    )
    (csv_file,) = Path(output).rglob("part-*.csv")
    assert (
        csv_file.read_text()
        == "month,line_count,net_amount,spend\n2026-04-01,1,50.00,50.00\n"
    )


@pytest.mark.parametrize(
    "option",
    [
        ["--quota", "lots"],
        ["--material", "5000"],
        ["--policy", '{"colour": 1}'],
        ["--policy", "@missing"],
    ],
)
def test_invalid_option_values_report_usage_error(option, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["post_close_job", "--data-dir", "in", "--output", "out", *option])
    assert f"argument {option[0]}: expected" in capsys.readouterr().err


def test_invalid_job_argument_exits_with_one_line_error(spark, output):
    with pytest.raises(
        SystemExit, match="tallymill close_cycle_job: expected a month as YYYY-MM"
    ):
        main(
            [
                "close_cycle_job",
                "--data-dir",
                "in",
                "--output",
                output,
                "--month",
                "April",
            ]
        )
