from datetime import datetime, timedelta
from pathlib import Path

import pytest

from course_audit import Policy
from course_audit.__main__ import main
from course_audit.directory import discover_audits
from course_audit.operators import ancestry
from course_audit.settings import SettingsError, load_settings
from tests.support import (
    anchor,
    course,
    read_csv_files,
    item,
    path,
    rows,
    user,
    write_snapshot,
)

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "settings.example.toml"


def write_settings_file(folder, toml_text):
    (folder / "settings.toml").write_text(toml_text)
    return str(folder / "settings.toml")


def test_example_settings_match_default_policy():
    assert load_settings(EXAMPLE_SETTINGS_PATH).policy == Policy()


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ('report_folder = "r"', "no source"),
        ('snapshot = "s"', "no report_folder"),
        ('snapshot = "s"\nreport_dir = "r"', "unknown key .* report_dir"),
        ("[media]\nthreshold = 5", "unknown key .* threshold"),
        ('[media]\nextensions = "mp3|mp4"', "extensions must be of the same kind"),
        ('snapshot = "s"\n[database]\nurl = "jdbc:x"', "not both"),
        (
            '[database]\nurl = "jdbc:x"\npassword_env = "NO_SUCH_VARIABLE"',
            "NO_SUCH_VARIABLE is not set",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, problem):
    with pytest.raises(SettingsError, match=problem):
        load_settings(write_settings_file(tmp_path, text))


def test_password_is_read_from_environment_and_omitted_from_repr(tmp_path, monkeypatch):
    # Dummy password for testing.
    monkeypatch.setenv("LMS_PASSWORD", "not-a-real-secret")
    toml_text = 'report_folder = "r"\n[database]\nurl = "jdbc:x"\npassword_env = "LMS_PASSWORD"\nproperties.user = "audit"'
    settings = load_settings(write_settings_file(tmp_path, toml_text))
    assert settings.source.properties == {
        "user": "audit",
        "password": "not-a-real-secret",
    }
    assert "not-a-real-secret" not in repr(settings)


def test_report_is_written_under_run_name(spark, tmp_path, capsys):
    snapshot = write_snapshot(
        tmp_path / "snapshot",
        xyf_urls=[path(1, "/courses/1161-UNI00-ART/é.ogg")],
        xyf_files=[(1, 1_250_000, "audio/ogg")],
    )
    toml_text = f'snapshot = "{snapshot}"\nreport_folder = "{tmp_path}/reports"\n[media]\nextensions = ["ogg"]'
    options = [
        "--settings",
        write_settings_file(tmp_path, toml_text),
        "--term",
        "1161",
        "--run-at",
        "2016-05-04T03:02:01",
    ]
    assert main(["report", "mediafiles", *options]) == 0
    output_folder = tmp_path / "reports" / "mediafiles-1161-2016-05-04_030201"
    assert capsys.readouterr().out == f"{output_folder}\n"
    assert read_csv_files(output_folder)[0][1:] == [
        ["/courses/1161-UNI00-ART/é.ogg", "é.ogg", "1.2", "audio/ogg"]
    ]

    assert main(["report", "mediafiles", *options]) == 1
    assert "already exists" in capsys.readouterr().err


def test_run_passes_audit_parameters_and_defaults_to_current_time(
    spark, tmp_path, capsys
):
    last_month = datetime.now() - timedelta(days=30)
    snapshot = write_snapshot(
        tmp_path / "snapshot",
        course_main=[course(1)],
        lms_users=[user(1)],
        course_users=[(1, 1, "P", last_month)],
    )
    settings_path = write_settings_file(
        tmp_path, f'snapshot = "{snapshot}"\nreport_folder = "{tmp_path}/reports"'
    )

    def run_audits(*args):
        assert main(["run", *args, "--settings", settings_path]) == 0
        return capsys.readouterr().out.strip()

    activity_folder, instructors_folder = run_audits(
        "course_activity_status", "course_instructors", "--set", "days=7"
    ).split()
    assert read_csv_files(activity_folder)[0][1][-1] == "idle"
    assert read_csv_files(instructors_folder)[0][1][3] == '["abc@example.edu"]'
    assert rows(
        spark.read.parquet(
            run_audits("course_members", "--set", "role=P", "--format", "parquet")
        )
    ) == [(1, 1)]


def test_multiple_streams_keep_separate_state_and_resume(
    spark, data_dir, tmp_path, capsys
):
    settings_path = write_settings_file(
        tmp_path,
        f'snapshot = "{data_dir}/sf0.01"\nreport_folder = "{tmp_path}/reports"',
    )
    streams = ["stream_large_file_alerts", "stream_force_completion_alerts"]
    for day in ("2016-03-01", "2016-03-02"):
        assert (
            main(
                [
                    "run",
                    *streams,
                    "--format",
                    "parquet",
                    "--run-at",
                    day,
                    "--settings",
                    settings_path,
                ]
            )
            == 0
        )
        assert [
            spark.read.parquet(folder).count()
            for folder in capsys.readouterr().out.split()
        ] == [502, 583]
    version_folders = (tmp_path / "reports" / "state").glob("*/table/batch=*/version=*")
    assert sorted(folder.parts[-4] for folder in version_folders) == sorted(streams)


def test_later_commands_reuse_index_and_partitioned_snapshot(
    spark, tmp_path, capsys, monkeypatch
):
    snapshot = write_snapshot(
        tmp_path / "snapshot",
        course_main=[course(1)],
        course_contents=[item(1, title="Week 1"), item(2, 1, body=anchor("a.pdf"))],
        xyf_urls=[path(1, "/internal/courses"), path(2, "/internal/courses/GONE", 1)],
        xyf_files=[(2, 2_500_000_000_000, None)],
    )

    def run_and_get_first_row(source, *args):
        toml_text = f'snapshot = "{source}"\nreport_folder = "{tmp_path}/reports"\n[orphans]\nin_terabytes = true'
        assert (
            main([*args, "--settings", write_settings_file(tmp_path, toml_text)]) == 0
        )
        return [
            row
            for file_rows in read_csv_files(capsys.readouterr().out.split()[0])
            for row in file_rows[1:]
        ][0]

    assert run_and_get_first_row(
        snapshot, "run", "index_content_tree", "partition_snapshot_by_term"
    ) == ["0", "36", "1", "0"]
    monkeypatch.delattr(ancestry, "_extended")
    partitioned_snapshot = tmp_path / "reports" / "state" / "partition_snapshot_by_term"
    assert "Week 1" in run_and_get_first_row(snapshot, "run", "hardlink_worklist")
    assert "Week 1" in run_and_get_first_row(
        partitioned_snapshot, "run", "hardlink_worklist", "--term", "1157"
    )
    assert run_and_get_first_row(
        partitioned_snapshot, "report", "orphaned-internal"
    ) == ["GONE", "2.5", "/internal/courses/GONE"]


def test_batch_writes_to_report_folder_and_lists_rejected_requests(
    spark, tmp_path, capsys
):
    toml_text = f'snapshot = "{write_snapshot(tmp_path / "snapshot")}"\nreport_folder = "{tmp_path}/reports"'
    options = [
        "--settings",
        write_settings_file(tmp_path, toml_text),
        "--run-at",
        "2016-05-04",
    ]
    assert (
        main(["batch", "hardlinks:1161:greedy", "hardlinks", "mediafiles", *options])
        == 1
    )
    expected_names = [
        "hardlinks-greedy-1161-2016-05-04_000000",
        "mediafiles-all-2016-05-04_000000",
    ]
    assert (
        sorted(folder.name for folder in (tmp_path / "reports").iterdir())
        == expected_names
    )
    assert capsys.readouterr().out.split()[1] == "term_required"


@pytest.mark.parametrize(
    ("arguments", "problem"),
    [
        (["report", "hardlinks"], "needs a term"),
        (["report", "stale-courses"], "table course_main is missing"),
        (["run", "grades"], "unknown audit"),
        (
            ["run", "course_catalog", "--term", "1157"],
            "no parameter term; choose from: none",
        ),
        (
            ["run", "course_catalog", "predict_hardlink_risk"],
            "predict_hardlink_risk needs a term",
        ),
        (
            ["run", "stale_courses", "--set", "weeks=1"],
            "no parameter weeks; choose from: as_of, days",
        ),
        (["extract", "somewhere"], "no [database]"),
    ],
)
def test_invalid_command_prints_error_and_writes_nothing(
    spark, tmp_path, capsys, arguments, problem
):
    settings_path = write_settings_file(
        tmp_path, f'snapshot = "{tmp_path}"\nreport_folder = "{tmp_path}/reports"'
    )
    assert main([*arguments, "--settings", settings_path]) == 1
    assert problem in capsys.readouterr().err
    assert not (tmp_path / "reports").exists()


def test_list_command_describes_every_audit(capsys):
    assert main(["list"]) == 0
    listed_audits = [
        line.split(":")[0].strip()
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    ]
    assert listed_audits == list(discover_audits())
    assert {
        "stale_courses",
        "report_stale_courses",
        "stream_daily_access",
        "predict_hardlink_risk",
    } < set(listed_audits)
