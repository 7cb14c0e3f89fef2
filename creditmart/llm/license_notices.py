"""Find licence notices in texts, also misspelt ones.

A notice with at most k edits keeps at least one of k + 1 pieces unchanged. So every notice is cut
into that many pieces, plain substring search finds them, and only the text around a found piece is
matched with bounded edits. Notices with no allowed edits are their own single piece.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from creditmart.llm.words import LOWER_WORDS, text_slices


@dataclass(frozen=True)
class Notice:
    """Words to look for, in lower case without punctuation, and how many edits they may have.

    ``ending`` are the words that tell the licence from its relatives: they follow letter by letter.
    None of ``unless`` may come next, as it would name another licence.
    """

    label: str
    words: str
    edits: int = 0
    ending: str = ""
    unless: tuple[str, ...] = ()


#: Names that decide a licence by themselves when their words stand next to each other.
LICENSE_NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
#: Sentences that licences and licence notices use.
LICENSE_NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("mit", "released under the mit license", 2),
    Notice("apache", "licensed under the apache license version 2 0", 3),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "this program is free software you can redistribute it and or modify it", 5),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("cc by nc", "licensed under", 2, "cc by nc"),
    Notice("cc by sa", "licensed under", 2, "cc by sa"),
    Notice("cc by", "licensed under", 2, "cc by", ("nc", "sa", "nd")),
    Notice("cc by", "creative commons attribution", 2),
    Notice("public domain", "released into the public domain", 2),
)
_FOUND = "array<struct<label string, first_word int, end_word int, edits int, named boolean>>"


class NoticeSearch:
    """Pieces and bounded-edit patterns of a set of notices."""

    def __init__(self, names: Sequence[Notice], notices: Sequence[Notice]):
        self.plans = []
        for named, notice in [*((True, x) for x in names), *((False, x) for x in notices)]:
            # Exact notices must be whole words; the spaces around them say so.
            target = f" {notice.words} ".encode() if not notice.edits else notice.words.encode()
            count = notice.edits + 1
            cuts = [len(target) * k // count for k in range(count + 1)]
            pieces = [(target[a:b], a) for a, b in zip(cuts, cuts[1:])]
            pattern = rb"(?b)(?:%s){e<=%d}" % (regex.escape(target, literal_spaces=True), notice.edits)
            length = len(target)
            if notice.ending:
                # The ending is never misspelt, so it is the one piece to search for.
                ending = f" {notice.ending}".encode()
                pieces = [(ending + b" ", length)]
                pattern += regex.escape(ending, literal_spaces=True) + rb"(?= )"
                length += len(ending)
            self.plans.append((named, notice, length, pieces, regex.compile(pattern)))

    def find(self, text: bytes) -> Iterator[tuple[str, int, int, int, bool]]:
        """(label, first word, word after the last, edits, named) in ``text``, spaced words."""
        for named, notice, length, pieces, pattern in self.plans:
            others = tuple(f" {word} ".encode() for word in notice.unless)
            windows = []
            for piece, offset in pieces:
                at = text.find(piece)
                while at >= 0:
                    start = max(0, at - offset - notice.edits)
                    windows.append((start, at - offset + length + notice.edits))
                    at = text.find(piece, at + 1)
            done = passed = counted = 0
            for start, end in sorted(windows):
                if not notice.edits:
                    match = (start, end, 0)
                else:
                    # Windows of neighbouring notices overlap, so the search goes on from the last match.
                    start = max(start, done)
                    if end - start < length - notice.edits or not (found := pattern.search(text, start, end)):
                        continue
                    match = (*found.span(), sum(found.fuzzy_counts))
                    done = match[1]
                    if others and text.startswith(others, done):
                        continue
                # Spaces are counted on from the last match, since a long text can have very many.
                begin = match[0] + 1
                passed, counted = passed + text.count(b" ", counted, begin), begin
                yield notice.label, passed - 1, passed + text.count(b" ", begin, match[1] - 1), match[2], named


def find_license_notices(
    docs: DataFrame, names: Sequence[Notice] = LICENSE_NAMES, notices: Sequence[Notice] = LICENSE_NOTICES
) -> DataFrame:
    """List the licence names and notices in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lower-cased. Returns one row per input row:
    ``doc_id``, ``n_words`` and ``found``, an array of ``label``, ``first_word``, ``end_word`` (the
    word after the last), ``edits`` and ``named`` (a licence name, letter by letter).

    NULL and empty texts have no words and nothing found. Every row is judged by itself, so repeated
    rows get equal results and an empty table stays empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(names, notices)
        fields = ("label", "first_word", "end_word", "edits", "named")
        for batch in text_slices(batches):
            counts, found = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().translate(LOWER_WORDS).split()
                counts.append(len(words))
                found.append([dict(zip(fields, x, strict=True)) for x in search.find(b" %s " % b" ".join(words))])
            kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("edits", pa.int32()), ("named", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "found"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_words long, found {_FOUND}")
