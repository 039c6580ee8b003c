from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from saleclock.errors import SharedStorageError
from saleclock.operators.reshape import create_literal_df
from saleclock.scratch import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from saleclock.sources.folders import read_documents, write_documents
from saleclock.sources.imports import import_table
from saleclock.sources.staging import read_csv, write_csv
from saleclock.sources.warehouse import Warehouse
from tests.awkward import EDGE_CASE_TEXTS
from tests.builders import day, document, table
from tests.compare import sorted_tuples


def test_csv_round_trip_preserves_values(strained_spark, out_dir):
    special_chars = ',"\\#\r\n\t \x00a'
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product(special_chars, repeat=size)
    ]
    rows = [
        (text, [text, None], text)
        for text in [*texts, *EDGE_CASE_TEXTS, "long " * 100_000]
    ]
    rows += [(None, None, None), ("", [], "")]
    schema = "first string, list array<string>, last string"
    source_df = create_literal_df(strained_spark, rows, schema)
    write_csv(source_df, out_dir)
    assert sorted_tuples(read_csv(strained_spark, out_dir, schema)) == sorted_tuples(
        source_df
    )


def test_csv_is_readable_by_pandas(spark, out_dir):
    rows = [('Say "hi", -50%', day(0.5)), ("two\nlines", day(-9000))]
    write_csv(
        create_literal_df(spark, rows, "title string, at timestamp").coalesce(1),
        out_dir,
    )
    (file,) = Path(out_dir).glob("*.csv")
    assert list(pd.read_csv(file, parse_dates=["at"]).itertuples(index=False)) == rows


def test_read_csv_rejects_mismatched_header(spark, out_dir):
    write_csv(
        create_literal_df(spark, [("a", "b")], "title string, game_id string"), out_dir
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, out_dir, "game_id string, title string").collect()


def test_table_can_be_overwritten_by_query_on_itself(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    original_df = warehouse.replace("numbers", spark.range(3))
    draft = warehouse.draft("numbers", original_df.selectExpr("id + 10 AS id"))
    assert sorted_tuples(warehouse.read("numbers")) == [(0,), (1,), (2,)]
    draft.publish()
    assert sorted_tuples(warehouse.read("numbers")) == [(10,), (11,), (12,)]
    assert sorted_tuples(original_df) == [(0,), (1,), (2,)]


def test_unpublished_draft_is_not_visible_to_readers(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.draft("numbers", spark.range(5))
    assert not warehouse.has("numbers")
    warehouse.replace("numbers", spark.range(1))
    assert sorted_tuples(warehouse.read("numbers")) == [(0,)]


def test_only_replaced_and_abandoned_folders_are_superseded(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    replaced = warehouse.draft("numbers", spark.range(1))
    replaced.publish()
    abandoned = warehouse.draft("numbers", spark.range(2))
    warehouse.replace("numbers", spark.range(3))
    warehouse.append("numbers", spark.range(4))
    warehouse.draft("numbers", spark.range(5))
    assert warehouse.read("numbers").count() == 7
    assert warehouse.commits("numbers").superseded() == [
        replaced.commit.folder,
        abandoned.commit.folder,
    ]


def test_document_round_trip_preserves_names_and_content(spark, out_dir):
    bodies = {"plain": "{}", "a b+c%20é": '{\r\n  "type": "ü"\n}\n', "em pty+%": ""}
    documents = [document(name, body) for name, body in bodies.items()]
    write_documents(table(spark, "info_documents", documents), out_dir)
    assert sorted_tuples(
        read_documents(spark, out_dir), "file_name", "body", "byte_count"
    ) == sorted(
        (f"{name}.json", body, len(body.encode())) for name, body in bodies.items()
    )


def test_write_documents_rejects_existing_folder_and_path_traversal(
    spark, tmp_path, out_dir
):
    documents_df = table(spark, "info_documents", [document("../escaped", "{}")])
    with pytest.raises(FileExistsError):
        write_documents(documents_df, str(tmp_path))
    with pytest.raises(PySparkException, match="Not a plain file name"):
        write_documents(documents_df, out_dir)
    assert not (tmp_path / "escaped.json").exists()


def test_imports_parquet_written_by_pandas(strained_spark, tmp_path, out_dir):
    warehouse = Warehouse(strained_spark, out_dir)
    history = {
        "id": pd.Categorical([" a\t"]),
        "time": pd.to_datetime(["2024-01-01 12:00"]).as_unit("ns"),
        "deal_price": pd.array([14.99], "float32"),
        "regular_price": pd.array([19.99], "float32"),
        "discount_pct": pd.array([225], "uint8"),
    }
    pd.DataFrame(history).to_parquet(tmp_path / "log")
    column_mapping = {"id": "game_id", "time": "observed_at"}
    imported_df = import_table(
        warehouse, "game_history", str(tmp_path / "log"), column_mapping
    )
    assert sorted_tuples(imported_df.drop("fetched_at")) == [
        ("a", day(0.5), 14.99, 19.99, 225)
    ]

    pd.DataFrame({"title": ["Z", "A"], "game_id": ["z", " "]}).to_parquet(
        tmp_path / "titles"
    )
    imported_df = import_table(warehouse, "game_list", str(tmp_path / "titles"))
    assert sorted_tuples(imported_df) == [("A", None, 1), ("Z", "z", 0)]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


def test_cluster_session_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedStorageError):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_temp_folder():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert [
        get_shared_folder(session),
        get_shared_folder(session),
    ] == checkpoint_dirs * 2
    assert Path(checkpoint_dirs[0]).is_dir()
