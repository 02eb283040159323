"""Word counts over a folder of text files read as a stream."""

from __future__ import annotations

from roadwatch.streaming.words import counts_table, publish_counts, read_text_stream, stream_word_counts


def test_words_of_files_that_arrive_later_are_added(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    for name, text in (("a.txt", "Road closed\n\nroad"), ("b.txt", "road open\n")):
        (folder / name).write_text(text)
        publish_counts(stream_word_counts(read_text_stream(spark, str(folder))), counts_table(spark, f"{tmp_path}/counts"), f"{tmp_path}/checkpoint")
    assert {r.word: r.cnt for r in counts_table(spark, f"{tmp_path}/counts").read().collect()} == {"road": 3, "closed": 1, "open": 1}
