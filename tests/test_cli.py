import json

from feedgate.cli import main
from tests.support import read_feed_lines, write_text


def test_validate_prints_each_result_and_fails_only_in_strict_mode(
    spark, tmp_path, capsys
):
    source_path = write_text(tmp_path / "in.csv", "Name,Age\nAnn,x\n")
    dataset_config = {
        "dataset_name": "people",
        "s3_path": source_path,
        "min_rows": 2,
        "mandatory_values": ["Name"],
    }
    rule_file = write_text(tmp_path / "rules.json", json.dumps([dataset_config]))
    assert main(["validate-dataset", "people", rule_file], spark) == 0
    assert capsys.readouterr().out.splitlines() == [
        "failed  min_rows: Expected at least 2, but got 1 rows.",
        "passed  mandatory_values on Name",
    ]
    assert main(["validate-dataset", "people", rule_file, "--strict"], spark) == 1
    assert (
        main(
            [
                "validate-columns",
                source_path,
                '{"Name": ["not_null"]}',
                str(tmp_path / "out"),
                "--strict",
            ],
            spark,
        )
        == 0
    )


def test_invalid_arguments_exit_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["validate-columns", "unread.csv", "{'Name': []}", str(tmp_path)], spark)
        == 2
    )
    assert "not valid JSON" in capsys.readouterr().err


def test_delivery_commands_print_output_path(spark, tmp_path, capsys):
    source_path = write_text(tmp_path / "in.csv", "Name,Age\nAnn,007\n")
    for command, output_dir in (("redelimit", "feeds"), ("snapshot", "archive")):
        assert (
            main(
                [
                    command,
                    source_path,
                    str(tmp_path / output_dir),
                    "--run-date",
                    "2023-08-31",
                ],
                spark,
            )
            == 0
        )
        assert capsys.readouterr().out == f"{tmp_path}/{output_dir}/in_20230831.csv\n"
    assert read_feed_lines(tmp_path / "feeds") == ["Ann|007"]
    assert main(["audit-snapshot", f"{tmp_path}/archive/in_20230831.csv"], spark) == 0
    assert (
        main(
            [
                "restore-snapshot",
                f"{tmp_path}/archive/in_20230831.csv",
                f"{tmp_path}/back.csv",
            ],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out == f"{tmp_path}/back.csv\n"
    assert (tmp_path / "back.csv").read_text() == "Name,Age\nAnn,007\n"
    write_text(tmp_path / "archive" / "in_20230831.csv", "Name,Age\nAnn,008\n")
    assert main(["audit-snapshot", f"{tmp_path}/archive/in_20230831.csv"], spark) == 1
    assert capsys.readouterr().out.startswith("changed")
