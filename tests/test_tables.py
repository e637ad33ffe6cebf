from pathlib import Path
from types import SimpleNamespace

import pytest

from firmlake import workspace
from firmlake.errors import IncompleteLoadError
from firmlake.sources import changes, database, tables
from tests.support import assert_same_rows, list_data_files, settings


def collect_sorted_ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def create_df_failing_on_last_row(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('stopped'), id) AS id"
    )


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    target = str(tmp_path / "t")
    assert tables.write_replace(spark.range(5), target).rows == 5
    tables.write_replace(tables.read_table(spark, target).filter("id > 2"), target)
    assert tables.write_append(spark.range(1), target) == 1
    assert collect_sorted_ids(tables.read_table(spark, target)) == [0, 3, 4]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    target = str(tmp_path / "t")
    tables.write_replace(spark.range(3), target)
    with pytest.raises(Exception, match="stopped"):
        tables.write_replace(create_df_failing_on_last_row(spark), target)
    assert collect_sorted_ids(tables.read_table(spark, target)) == [0, 1, 2]


def test_empty_overwrite_truncates_table_unless_keep_if_empty(spark, tmp_path):
    target = str(tmp_path / "t")
    tables.write_replace(spark.range(2), target)
    assert tables.write_replace(
        spark.range(0), target, keep_if_empty=True
    ).frame.isEmpty()
    assert collect_sorted_ids(tables.read_table(spark, target)) == [0, 1]
    tables.write_replace(tables.read_table(spark, target).filter("id > 9"), target)
    assert collect_sorted_ids(tables.read_table(spark, target)) == []


def test_ensure_table_preserves_existing_table(spark, tmp_path):
    target = str(tmp_path / "t")
    assert tables.ensure_table(spark, target, "id BIGINT").isEmpty()
    tables.write_append(spark.range(2), target)
    assert collect_sorted_ids(tables.ensure_table(spark, target, "id BIGINT")) == [0, 1]


def test_ensure_table_completes_interrupted_swap(spark, tmp_path):
    spark.range(9).write.parquet(
        str(tmp_path / ".spark-staging-unfinished/edition=current")
    )
    spark.range(2).write.parquet(
        str(tmp_path / ".spark-staging-complete/edition=current")
    )
    (tmp_path / ".spark-staging-complete/_SUCCESS").touch()
    assert collect_sorted_ids(
        tables.ensure_table(spark, str(tmp_path), "id BIGINT")
    ) == [0, 1]


def test_load_counts(spark):
    counts = tables.load_counts(spark, {"some": spark.range(3), "none": spark.range(0)})
    assert_same_rows(counts, [("some", 3), ("none", 0)])


def test_changes_do_not_rewrite_files_until_compaction(spark, tmp_path, monkeypatch):
    def replace_rows(keys: list, rows: list, by: str = "key") -> None:
        changed_keys = spark.createDataFrame([(key,) for key in keys], f"{by} BIGINT")
        changes.replace_rows_by_key(
            spark.createDataFrame(rows, "key LONG, value LONG"), changed_keys, target
        )

    def read_affected_rows() -> set:
        return set(
            tables.read_table(spark, target).filter("key IS NULL OR key < 3").collect()
        )

    monkeypatch.setattr(changes, "MAX_LAYERS", 3)
    target = str(tmp_path)
    tables.write_replace(
        spark.range(50_000).selectExpr("id AS key", "id AS value"), target
    )
    files_before = list_data_files(target)
    replace_rows([0, 1, None], [(1, -1), (1, -2), (None, -3)])
    assert read_affected_rows() == {(1, -1), (1, -2), (2, 2), (None, -3)}
    replace_rows([0, None], [(0, -4)])
    assert read_affected_rows() == {(0, -4), (1, -1), (1, -2), (2, 2)}
    assert files_before < list_data_files(target)

    replace_rows([2], [])
    assert (
        not files_before & list_data_files(target)
        and tables.Layers.of(spark, target).count == 0
    )
    replace_rows([0], [(0, -5)])
    replace_rows([-1], [], by="value")
    assert read_affected_rows() == {(0, -5), (1, -2)}
    assert tables.read_table(spark, target).count() == 49_999


def test_failed_replace_by_key_preserves_existing_table(spark, tmp_path):
    tables.write_replace(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        changes.replace_rows_by_key(
            create_df_failing_on_last_row(spark), spark.range(100), str(tmp_path)
        )
    assert collect_sorted_ids(tables.read_table(spark, str(tmp_path))) == [0, 1, 2]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged = workspace.stage(spark.range(3))
    assert Path(staged.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert (staged.rows, collect_sorted_ids(staged.frame)) == (3, [0, 1, 2])
    staged.discard()
    assert not Path(staged.path).exists()


def test_cluster_session_does_not_fall_back_to_local_defaults():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get={}.get, getAll={}),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
    with pytest.raises(RuntimeError, match="spark.firmlake.jdbc.url"):
        database.JdbcConfig.from_settings(cluster_session)


def test_jdbc_config_is_read_from_session_settings(spark):
    # The URL and user are dummy values.
    options = {
        "url": "jdbc:postgresql://db.example/board",
        "user": "loader",
        "connections": "3",
    }
    with settings(
        spark, {database.SETTING_PREFIX + key: value for key, value in options.items()}
    ):
        jdbc_config = database.JdbcConfig.from_settings(spark)
    assert jdbc_config == database.JdbcConfig(options["url"], {"user": "loader"}, 3)


def test_jdbc_table_is_swapped_only_after_complete_load(spark):
    jdbc_config = database.JdbcConfig.from_settings(spark)
    for row_count in (5, 3):
        database.replace_jdbc_table(
            spark.range(row_count), row_count, jdbc_config, "swapped"
        )
    with pytest.raises(IncompleteLoadError):
        database.replace_jdbc_table(spark.range(7), 8, jdbc_config, "swapped")
    with pytest.raises(Exception, match="stopped"):
        database.replace_jdbc_table(
            create_df_failing_on_last_row(spark), 100, jdbc_config, "swapped"
        )
    assert collect_sorted_ids(
        database.read_jdbc(spark, jdbc_config, "SELECT * FROM swapped")
    ) == [0, 1, 2]


def test_jdbc_table_is_reloaded_when_task_retry_duplicates_rows(spark, monkeypatch):
    jdbc_config = database.JdbcConfig.from_settings(spark)
    original_write = database.write_jdbc
    duplicate_writes = []

    def write_with_duplicates_once(df, connection, table, mode):
        original_write(df, connection, table, mode)
        if mode == "overwrite" and not duplicate_writes:
            duplicate_writes.append(
                original_write(df.limit(2), connection, table, "append")
            )

    monkeypatch.setattr(database, "write_jdbc", write_with_duplicates_once)
    database.replace_jdbc_table(spark.range(4), 4, jdbc_config, "retried")
    assert duplicate_writes
    assert collect_sorted_ids(
        database.read_jdbc(spark, jdbc_config, "SELECT * FROM retried")
    ) == [0, 1, 2, 3]


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, tmp_path):
    target = str(tmp_path)
    tables.write_replace(spark.range(1), target)
    orphaned_task_dir = (
        f"{tables.get_current_version_path(target)}/_temporary/0/task_1_0001_m_000000"
    )
    spark.range(1, 2).write.parquet(orphaned_task_dir)
    tables.write_append(spark.range(1, 2), target)
    assert collect_sorted_ids(tables.read_table(spark, target)) == [0, 1]
    with pytest.raises(Exception, match="stopped"):
        tables.write_append(create_df_failing_on_last_row(spark), target)
    assert collect_sorted_ids(tables.read_table(spark, target)) == [0, 1]
    assert not tables.list_orphaned_writes(spark, target)
