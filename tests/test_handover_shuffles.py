"""Tests that staging minimizes shuffles of wide records and file contents."""

from __future__ import annotations

from datetime import date
from starloom.plans import loads
from starloom.sources import large_files, listing
from tests.support import create_df, values


def test_large_file_is_chunked_without_shuffle(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(large_files, "PIECE_LINES", 2)
    (tmp_path / "lines").write_text("a\n\nc\n")
    path = f"file:{tmp_path}/lines"
    file_metadata = [(1, "utf-8", listing.path_key(path))]
    files_df = create_df(
        spark, "file_id bigint, charset string, path_key string", file_metadata
    )
    chunks_df = large_files._pieces(files_df, [path])
    chunks_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert [text for _, text in values(chunks_df, "piece", "text")] == ["a\n\n", "c\n"]
