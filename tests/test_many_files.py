"""Tests for ingesting directories with many small files."""

from __future__ import annotations

from starloom.sources.deliveries import as_deliveries, find_new_deliveries
from starloom.sources.listing import list_delivered_files
from tests.support import values


def test_directory_ingestion_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    names = [f"{'_' * (i % 2)}{i}" for i in range(2000)]
    for name in names:
        (tmp_path / name).write_text(name)
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        commands.append(command[0])
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    files_df = as_deliveries(spark, list_delivered_files(spark, str(tmp_path)), "utf-8")
    new_df = find_new_deliveries(files_df, files_df.filter("file_name = '0'"))
    assert commands.count("c") < len(names)
    assert values(new_df, "file_name", "content") == sorted(
        (n, n.encode()) for n in names[1:]
    )


def test_small_listing_does_not_trigger_broadcast_of_file_contents(
    spark, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text("a")
    files_df = as_deliveries(spark, list_delivered_files(spark, str(tmp_path)), "utf-8")
    files_df.join(spark.range(10**9).toDF("file_id"), "file_id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_local_and_hadoop_filesystems_return_same_files(spark, tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    for name in ("a b%20[1].csv", "deep/c", "empty", ".gone.crc"):
        (tmp_path / "in" / name).write_text(name.removeprefix("empty"))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.many.link./at", tmp_path.as_uri()
    )
    local_files, hadoop_files = (
        values(
            as_deliveries(spark, list_delivered_files(spark, path), "utf-8"),
            "run_id",
            "content",
        )
        for path in (f"{tmp_path}/in", "viewfs://many/at/in")
    )
    assert local_files == hadoop_files and len(local_files) == 3
