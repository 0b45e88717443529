import gzip
import math
import re

import pytest

from subpop import FitError, load_model
from subpop.fitting.files import fit_files
from subpop.sources.text import MalformedLinesError, check_files, load_value_files
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up_tables import generate_values


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_part_files(directory):
    return "".join(path.read_text() for path in sorted(directory.glob("part-*")))


def test_valid_lines_are_loaded_and_invalid_lines_quarantined(
    spark, text_files, output
):
    # The invalid lines are synthetic test data.
    plain = b"1.5\n  2 \r1e3\r\n\nabc\n-4\r\n"
    compressed = gzip.compress(b"2\nNaN")
    input_dir = text_files({"a.txt": plain, "b.gz": compressed})
    loaded = load_value_files(spark, input_dir, output)
    assert loaded.values.dtypes == [("x", "double")]
    assert_same_rows(loaded.values, [(1.5,), (2.0,), (1000.0,), (-4.0,), (2.0,)])
    quarantined = [
        (row.file.rsplit("/")[-1], *row[1:]) for row in loaded.quarantine.collect()
    ]
    expected = [
        ("a.txt", "", "blank"),
        ("a.txt", "abc", "malformed"),
        ("b.gz", "NaN", "non_finite"),
    ]
    assert (sorted(quarantined), loaded.n_rejected) == (expected, 3)


@pytest.mark.parametrize("line", [b"", b"12 mm"])
def test_strict_load_fails_before_writing_values(
    spark, text_files, tmp_path, output, line
):
    with pytest.raises(MalformedLinesError, match="bad.txt"):
        load_value_files(
            spark, text_files({"bad.txt": b"1\n%b\n2\n" % line}), output, strict=True
        )
    assert not (tmp_path / "output" / "values").exists()


def test_strict_load_quarantines_non_finite_values_without_failing(
    spark, text_files, output
):
    loaded = load_value_files(
        spark, text_files({"a": b"1\nInfinity\n"}), output, strict=True
    )
    assert (loaded.values.count(), loaded.n_rejected) == (1, 1)


def test_empty_files_load_as_empty_tables(spark, text_files, output):
    loaded = load_value_files(spark, text_files({"a": b""}), output, strict=True)
    assert (loaded.values.count(), loaded.quarantine.count(), loaded.n_rejected) == (
        0,
        0,
        0,
    )


def test_existing_output_is_not_overwritten(spark, text_files, output):
    input_dir = text_files({"a": b"1\n"})
    loaded = load_value_files(spark, input_dir, output)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        load_value_files(spark, input_dir, output)
    assert loaded.values.count() == 1


def test_line_numbers_are_correct_across_file_splits(spark, text_files, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    lines = [repr(value) for value in generate_values(1000).tolist()]
    lines[776], lines[900] = "NaN", ""
    input_dir = text_files({"long": "\r\n".join(lines).encode(), "short": b"1\n2\n"})
    checks = [
        (row.file.rsplit("/")[-1], *row[1:])
        for row in check_files(spark, input_dir).collect()
    ]
    expected = [
        ("long", 1000, 998, 1, 1, 0, 777, False),
        ("short", 2, 2, 0, 0, 0, None, True),
    ]
    assert sorted(checks) == expected


def test_fit_files_combines_inputs_and_writes_report(
    spark, text_files, tmp_path, output
):
    values = generate_values(2000)
    chunks = [
        "\n".join(map(repr, chunk.tolist())).encode()
        for chunk in (values[:700], values[700:])
    ]
    result = fit_files(
        spark, text_files({"a": b"reading\n" + chunks[0], "b": chunks[1]}), output
    )
    initial_params = result.fit.start.means, [values.std()] * 4, [0.25] * 4
    expected = brute_force.fit(values, initial_params)
    assert result.n_rejected == 1
    assert_same_rows(
        load_model(spark, f"{output}/model").components, zip(*expected.model)
    )

    header, body = read_part_files(tmp_path / "output" / "report").split("\n\n")
    pattern = f"cycle count: {expected.iterations}\ndatasize: 2000\nthreshold: 0.1\n"
    pattern += "loglikelihood: (.*)"
    assert float(re.fullmatch(pattern, header)[1]) == pytest.approx(
        expected.log_likelihood
    )
    floored = [
        [math.floor(param * 1000) / 1000 for param in c] for c in zip(*expected.model)
    ]
    assert body.splitlines() == [
        f"subpopulation {j}:\t(mean: {mean}\tstand dev: {std}\tweight: {weight})"
        for j, (mean, std, weight) in enumerate(floored)
    ]


def test_too_few_distinct_values_fails_without_writing_report(
    spark, text_files, tmp_path, output
):
    with pytest.raises(FitError, match="fewer than 4 distinct"):
        fit_files(spark, text_files({"a": b"1\n2\n3\n3.0\n"}), output)
    assert not (tmp_path / "output" / "report").exists()
