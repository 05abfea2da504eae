"""End-to-end job tests using file inputs and the CLI."""

import warnings
from itertools import pairwise

import pytest

from ringtrace import cli
from ringtrace.jobs import rings
from ringtrace.jobs.numeric import RejectedLinesWarning, label_components
from ringtrace.jobs.validation import validate_graph_lines, validate_link_lines
from ringtrace.maintenance.ring_table import RingTable
from ringtrace.operators.labels import UnsettledWarning
from ringtrace.operators.words import tokenize
from ringtrace.sources.link_files import read_lines
from ringtrace.sources.replay import as_text_files
from ringtrace.sources.warehouse import SCHEMAS
from tests import samples
from tests.support import bag, keyed, read_part_file_lines, collect_tuples, write_lines

CHAIN = [f"{i:03}:user" for i in range(150)]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def link_file(tmp_path):
    return write_lines(
        tmp_path / "in" / "links.csv",
        [*map(",".join, samples.LINKS), "", "short", "half,"],
    )


def test_export_csv_writes_and_overwrites_nodes_and_edges(
    spark, run, link_file, tmp_path
):
    output = tmp_path / "out"
    run("export-csv", link_file, output)
    nodes = read_part_file_lines(output / "nodes")
    edges = read_part_file_lines(output / "edges")
    assert (len(nodes), len(edges)) == (49, 50)
    assert "user9,user,0162-10:handy" in nodes and "user9,street-9" in edges

    write_lines(tmp_path / "in" / "links.csv", [' "a":user,b,ignored', "short"])
    run("export-csv", link_file, output, "--single-file")
    assert read_part_file_lines(output / "nodes") == [
        ' "a",user, "a":user',
        'b,, "a":user',
    ]
    assert len(list((output / "nodes").glob("part-*"))) == 1
    rejected = bag(spark.read.parquet(str(output / "quarantine")))
    assert rejected == {
        ("links.csv", ""): 1,
        ("links.csv", "short"): 1,
        ("links.csv", "half,"): 1,
    }


@pytest.mark.parametrize(
    "job, hops", [(rings.list_link_triplets, 100), (rings.list_user_triplets, 99)]
)
def test_chain_exceeding_max_rounds_warns_and_returns_unconverged_labels(
    spark, tmp_path, job, hops
):
    path = write_lines(tmp_path / "chain.csv", map(",".join, pairwise(CHAIN)))
    with pytest.warns(UnsettledWarning):
        rows = collect_tuples(job(spark, path, str(tmp_path / "out")))
    ring_by_user = {user: CHAIN[max(0, i - hops)] for i, user in enumerate(CHAIN)}
    assert all(
        (src_ring, dst_ring) == (ring_by_user[src], ring_by_user[dst])
        for src, dst, src_ring, dst_ring in rows
    )
    assert read_part_file_lines(tmp_path / "out" / "triplets") == sorted(
        f"({','.join(row)})" for row in rows
    )


@pytest.mark.parametrize("max_rounds, ring_of_c", [(1, "b"), (2, "a")])
def test_user_pairs_propagate_labels_one_user_hop_per_round(
    spark, tmp_path, max_rounds, ring_of_c
):
    path = write_lines(
        tmp_path / "links.csv", ["a,1", "b,1", "b,2", "c,2", "d,2", "c,3", "d,3"]
    )
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        rows = collect_tuples(
            rings.list_user_pairs(spark, path, str(tmp_path / "out"), max_rounds)
        )
    assert ("b", "c", "a", ring_of_c) in rows
    assert any(warning.category is UnsettledWarning for warning in caught) == (
        max_rounds == 1
    )


def test_numeric_components_write_output_and_reject_overwrite(spark, run, tmp_path):
    vertices_path = write_lines(
        tmp_path / "vertices.txt", [*map(str, samples.VERTICES), "1.5"]
    )
    edges_path = write_lines(
        tmp_path / "edges.txt", (f"{src} {dst}" for src, dst in samples.EDGES)
    )
    output = tmp_path / "out"
    run("components", vertices_path, edges_path, "--output", output, "--iterations", 5)
    expected = zip(samples.VERTICES, [1, 1, 1, 1, 1, 6, 6, 8, 8, 8, 1, 1, 8, 8, 1, 1])
    assert read_part_file_lines(output / "components") == sorted(
        f"{vertex} {label}" for vertex, label in expected
    )
    assert collect_tuples(spark.read.parquet(str(output / "quarantine"))) == [
        ("vertices.txt", "1.5", "vertices")
    ]
    with pytest.raises(FileExistsError):
        label_components(spark, vertices_path, edges_path, str(output))


def test_numeric_components_print_to_stdout_without_output_path(run, tmp_path, capsys):
    vertices_path = write_lines(tmp_path / "v.txt", "123")
    edges_path = write_lines(tmp_path / "e.txt", ["1 2", "2 3"])
    with pytest.warns(UnsettledWarning):
        run("components", vertices_path, edges_path, "--iterations", 1)
    assert sorted(capsys.readouterr().out.split()) == ["(1,1)", "(2,1)", "(3,2)"]


def test_replay_preserves_raw_lines(spark, frame):
    lines = [("\N{ZERO WIDTH NO-BREAK SPACE}a,b",)] * 4 + [("",), (" padded\t",)]
    replay_dir = as_text_files(frame(lines, "raw_line string"))
    assert sorted(
        collect_tuples(read_lines(spark, replay_dir).select("raw_line"))
    ) == sorted(lines)


def test_replay_preserves_file_names(spark, frame):
    lines = [(name, f"line of {name}") for name in ("plain.csv", "_a b+%41:ü/=.gz")]
    replay_dir = as_text_files(frame(lines, "file_name string, raw_line string"))
    assert sorted(collect_tuples(read_lines(spark, replay_dir))) == sorted(lines)


def test_rejected_numeric_lines_warn_without_quarantine(spark, tmp_path):
    vertices_path = write_lines(tmp_path / "v.txt", "12x")
    edges_path = write_lines(tmp_path / "e.txt", ["1 2", "1"])
    with pytest.warns(RejectedLinesWarning, match="2 lines"):
        label_components(spark, vertices_path, edges_path, iterations=1)


def test_word_count(run, tmp_path):
    run(
        "count-words",
        write_lines(tmp_path / "verses.txt", samples.VERSES),
        tmp_path / "out",
    )
    lines = read_part_file_lines(tmp_path / "out")
    assert len(lines) == 26 and {"(to,4)", "(the,3)", "(be,2)", "(tis,1)"} <= set(lines)


def test_tokenize_with_custom_separators(frame):
    assert keyed(
        tokenize(frame([("Größe zählt",)], "text string"), separators=" ")
    ) == {"größe": 1, "zählt": 1}


def test_generated_link_files(run, tmp_path):
    run("generate", tmp_path / "out", "--users", 3)
    lines = read_part_file_lines(tmp_path / "out")
    assert len(lines) == 15 and "user2:user,user-2@mail.com:mail" in lines


def test_link_validation_writes_valid_rows_and_quarantines_invalid_rows(
    spark, frame, tmp_path
):
    lines_df = frame(
        [(1, "f", "a:user,1:card"), (2, "f", "a:user,1:fax"), (3, "f", "")],
        SCHEMAS["link_lines"],
    )
    validate_link_lines(lines_df, frame([("card",)], "attr_type string"), str(tmp_path))
    assert collect_tuples(spark.read.parquet(str(tmp_path / "links"))) == [
        ("a:user", "1:card")
    ]
    quarantined = keyed(spark.read.parquet(str(tmp_path / "quarantine")))
    assert quarantined == {
        2: ("f", "a:user,1:fax", "unknown_type"),
        3: ("f", "", "blank"),
    }


def test_graph_validation_writes_valid_rows_and_quarantines_invalid_rows(
    spark, frame, tmp_path
):
    lines = [
        ("vertices", "1"),
        ("vertices", "01"),
        ("edges", "1 1"),
        ("edges", "1 2"),
        ("edges", "1"),
    ]
    validate_graph_lines(
        frame([(n, *line) for n, line in enumerate(lines)], SCHEMAS["graph_lines"]),
        str(tmp_path),
    )
    outputs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in ("vertices", "edges", "quarantine")
    }
    assert collect_tuples(outputs["vertices"]) + collect_tuples(outputs["edges"]) == [
        (1,),
        (1, 1),
    ]
    reasons = keyed(outputs["quarantine"].select("raw_line", "status"))
    assert reasons == {"01": "repeated", "1 2": "dangling", "1": "malformed"}


@pytest.fixture
def link_table(frame, tmp_path):
    rows = [
        ("b:user", "a:card"),
        ("b:user", "a:card"),
        ("c:user", "b:user"),
        (None, "x"),
    ]
    frame(rows).write.parquet(str(tmp_path / "links"))
    return tmp_path / "links"


def test_export_tables_with_reverse_edges_and_separate_vertex_tables(
    spark, run, link_table, tmp_path
):
    run(
        "export-tables",
        link_table,
        tmp_path / "out",
        "--add-reverses",
        "--separate-sides",
    )
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in (tmp_path / "out").iterdir()
    }
    assert row_counts == {
        "vertices": 3,
        "edges": 6,
        "src_vertices": 2,
        "dst_vertices": 2,
        "quarantine": 1,
    }


def test_export_numbered_graph_files(run, link_table, tmp_path):
    run("export-numbered", link_table, tmp_path / "out")
    assert read_part_file_lines(tmp_path / "out" / "vertices") == ["0", "1", "2"]
    assert read_part_file_lines(tmp_path / "out" / "edges") == ["1 0", "2 1"]


def test_ring_table_resumes_build_and_merges_incremental_batch(
    spark, run, link_table, tmp_path
):
    build_args = ("build-rings", link_table, tmp_path / "progress", tmp_path / "rings")
    assert (run(*build_args, "--stop-after-minutes", 0), run(*build_args)) == (
        cli.STOPPED_EARLY,
        0,
    )
    batch_path = write_lines(tmp_path / "new.csv", ["c:user,0:card"])
    run(
        "merge-delivery", batch_path, tmp_path / "merged", "--rings", tmp_path / "rings"
    )
    ring_by_vertex = keyed(RingTable(spark, str(tmp_path / "rings")).read())
    assert ring_by_vertex == dict.fromkeys(
        ["0:card", "a:card", "b:user", "c:user"], "0:card"
    )


def test_change_log_resumes_after_early_stop(spark, run, link_table, tmp_path):
    log_args = ("log-changes", link_table, tmp_path / "progress", tmp_path / "out")
    assert (
        run(*log_args, "--stop-after-minutes", 0) == cli.STOPPED_EARLY
        and not (tmp_path / "out").exists()
    )
    assert run(*log_args) == 0
    changes_df, labels_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("changes", "labels")
    )
    assert keyed(changes_df.groupBy("round_no").count()) == {1: 2, 2: 1}
    assert keyed(labels_df) == dict.fromkeys(["a:card", "b:user", "c:user"], "a:card")


def test_stream_command_processes_available_files(spark, run, link_file, tmp_path):
    run("stream", "link-files", tmp_path / "in", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 3


def test_query_runs_by_name(spark, run, data_root, tmp_path):
    run(
        "query",
        "attribute_type_profile",
        data_root / "sf0.001",
        "--output",
        tmp_path / "out",
    )
    assert "card" in keyed(spark.read.parquet(str(tmp_path / "out")))
