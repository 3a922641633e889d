"""Word hashes against Python's own splitting."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from coursepulse.llm import words


def plain(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


TEXTS = ["The the THE", None, "", " \t ", "a b", "ab", "é É x", "x" * 5000, "end\n", "one",
         "b a", " wide ", "the\rthe\x0bthe"]


def test_equal_words_have_equal_hashes(monkeypatch):
    for segment in (words.SEGMENT_BYTES, 7):
        monkeypatch.setattr(words, "SEGMENT_BYTES", segment)
        hashes, offsets = words.word_hashes(pa.array(["skip", *TEXTS]).slice(1))
        expected = [w for t in TEXTS for w in plain(t)]
        assert list(np.diff(offsets)) == [len(plain(t)) for t in TEXTS]
        assert len({(w, int(h)) for w, h in zip(expected, hashes)}) == len(set(expected))
        assert len(set(map(int, hashes))) == len(set(expected))


def test_windows_stay_inside_their_text():
    hashes, offsets = words.word_hashes(pa.array(["a b c d", "b c", "", "c d a b c"]))
    found, first = words.windows(hashes, offsets, 3)
    assert list(np.diff(first)) == [2, 0, 0, 3]
    assert found[0] == found[4] and len(set(map(int, found))) == 4


def test_slices_cover_the_batch():
    batch = pa.RecordBatch.from_pydict({"t": ["ab", None, "c" * 9, "", "d"]})
    parts = list(words.text_slices(batch, "t", 4))
    assert [x for p in parts for x in p["t"].to_pylist()] == batch["t"].to_pylist()
    assert len(parts) > 1


def test_a_worker_forgets_when_other_tasks_need_room():
    made = []
    for _ in range(2):
        words.remembered("encoder", lambda: made.append(1))
    words.forget()
    words.remembered("encoder", lambda: made.append(1))
    assert len(made) == 2


def test_counting_labelled_words_frees_what_other_tasks_remembered():
    from coursepulse.llm.language import _labelled_words
    words.remembered("encoder", lambda: "large")
    assert list(_labelled_words(iter([]))) == []
    assert words.remembered("encoder", lambda: "made again") == "made again"
