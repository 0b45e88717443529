import pytest

from subpop import load_model
from subpop.cli import main
from subpop.operators.scoring import SCORE_COLUMNS
from tests.made_up_tables import generate_values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def numbers(text_files):
    return text_files(
        {
            "good": "\n".join(map(repr, generate_values(200).tolist())).encode(),
            "bad": b"1\n\n",
        }
    )


def test_fit_files_prints_report(numbers, tmp_path, capsys):
    assert (
        main(
            [
                "fit-files",
                numbers,
                str(tmp_path / "out"),
                "--k",
                "2",
                "--threshold",
                "1",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "datasize: 201\nthreshold: 1.0\n" in stdout and "lines left out: 1" in stdout
    assert stdout.count("subpopulation") == 2


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--strict"], "malformed"),
        (["--k", "0"], "at least 1"),
        (["--threshold=-1"], "negative"),
    ],
)
def test_invalid_input_prints_error_and_exits_nonzero(
    numbers, tmp_path, capsys, options, complaint
):
    assert main(["fit-files", numbers, str(tmp_path / "out"), *options]) == 1
    assert complaint in capsys.readouterr().err


def test_validates_and_fits_each_file_separately(spark, numbers, tmp_path):
    assert main(["check-files", numbers, str(tmp_path / "checks")]) == 0
    assert main(["fit-each-file", numbers, str(tmp_path / "fits")]) == 0
    output_names = ["checks", "fits/models", "fits/skipped"]
    output_dfs = [spark.read.parquet(str(tmp_path / name)) for name in output_names]
    assert [df.count() for df in output_dfs] == [2, 4, 1]


def test_saved_model_supports_warm_start_and_scoring(spark, awkward_dir, tmp_path):
    input_args = [f"{awkward_dir}/events.parquet", "value"]
    first_path, second_path, scored_path = (
        str(tmp_path / name) for name in ("first", "second", "scored")
    )
    assert (
        main(
            ["fit-column", *input_args, first_path, "--k", "2", "--max-iterations", "2"]
        )
        == 0
    )
    assert main(["fit-column", *input_args, second_path, "--start", first_path]) == 0
    refit_rows = spark.read.parquet(second_path).orderBy("component").collect()
    assert (
        tuple(row.start_mean for row in refit_rows)
        == load_model(spark, first_path).means
    )
    assert main(["score", *input_args, scored_path, "--model", second_path]) == 0
    assert spark.read.parquet(scored_path).columns == [
        "event_id",
        "event_type",
        "value",
        *SCORE_COLUMNS,
    ]


def test_fit_groups_reads_catalog_table(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/events.parquet").createOrReplaceTempView(
        "some_events"
    )
    table_args = ["some_events", "value", str(tmp_path / "out"), "--format", "table"]
    assert main(["fit-groups", *table_args, "--k", "3", "--by", "event_type"]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9


def test_runs_builtin_job_by_name(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(["run", "stored_models.validate_models", awkward_dir, str(tmp_path)]) == 0
    )
    assert "status" in spark.read.parquet(capsys.readouterr().out.strip()).columns
    assert (tmp_path / "quarantine").exists()
    with pytest.raises(SystemExit):
        main(["run", "fits.no_such_job", awkward_dir, str(tmp_path)])
