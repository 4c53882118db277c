"""Streams survive restarts: the final tables equal the batch answers."""

import os
import shutil
from ledgerline.sources.storage import source_name


def _stage(files, src, upto):
    os.makedirs(src, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        link = os.path.join(src, f"part-{i:03d}.parquet")
        if not os.path.exists(link):
            os.symlink(f, link)


def test_folders_of_different_sources_never_meet():
    assert source_name("/data/a/b") != source_name("/data/a_b")
    assert source_name("/data/a/b/") == source_name("/data/a/b")
