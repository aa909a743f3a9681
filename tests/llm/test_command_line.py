"""Test that a job run from the command line writes its result rows and output files."""

from fieldlore.llm.__main__ import main
from fieldlore.llm.warc import read_warc
from tests.llm.support import sample


def test_archives_all_pages_to_warc(spark, sample_dir, tmp_path):
    result_dir = str(tmp_path / "rows")
    files_dir = str(tmp_path / "files")
    main(
        [
            "warc_archives",
            "--input",
            sample_dir,
            "--result",
            result_dir,
            "--files-dir",
            files_dir,
        ]
    )
    page_count = len(sample(sample_dir, "pages"))
    assert (
        spark.read.parquet(result_dir).count()
        == read_warc(spark, files_dir).count()
        == page_count
    )
