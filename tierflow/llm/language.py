"""Language identification by cross-parsing texts against suffix automata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.text import read_documents

UNDETERMINED = "und"
SEGMENT = 2048
_NEW_PHRASE = np.uint32(1 << 31)
_RARE_LETTER = 0xFFFE  # no character itself; stands for every letter beyond U+FFFF


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transition table of the automaton that accepts every substring of ``symbols``.

    Row 0 is the start state. A missing transition holds the move from the start state with the
    top bit set: following it closes the current phrase and opens the next with that symbol.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = new
            p = link[p]
        if p >= 0:
            q = moves[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = copy
                    p = link[p]
        last = new
    start = np.zeros(alphabet, np.uint32)
    start[list(moves[0])] = list(moves[0].values())
    table = np.tile(start | _NEW_PHRASE, (len(moves), 1))
    for state, row in enumerate(moves):
        if row:
            table[state, list(row)] = list(row.values())
    return table


@dataclass
class LanguageModel:
    """One automaton per language over a shared alphabet, stacked into a single table."""

    languages: list[str]
    symbol_of: np.ndarray  # by code point up to U+FFFF; 0 is any character never seen
    table: np.ndarray  # flat: next row offset, top bit set where a phrase ends
    roots: np.ndarray
    sizes: np.ndarray
    limit: float = 1.0  # phrases per letter from which a text is in none of the languages

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageModel:
        """Learn from one labelled text per language; case, digits and punctuation are ignored.

        Without any language, every text is undetermined.
        """
        languages = sorted(samples)
        known = sorted({c for t in samples.values() for c in t.lower() if c.isalpha() and ord(c) < 65536})
        symbol_of = np.zeros(65536, np.uint8 if len(known) < 254 else np.uint16)
        for code in range(65536):
            if not chr(code).isalpha() and code != _RARE_LETTER:
                symbol_of[code] = 1
        for i, c in enumerate(known):
            for form in {c, c.upper()}:
                if len(form) == 1:
                    symbol_of[ord(form)] = i + 2
        alphabet = len(known) + 2
        tables, roots, sizes, offset = [], [], [], 0
        for name in languages:
            symbols = symbol_of[code_points(samples[name])]
            symbols = symbols[(symbols != 1) | (np.roll(symbols, 1) != 1)]
            table = suffix_automaton(symbols.tolist(), alphabet)
            flag, state = table & _NEW_PHRASE, table & ~_NEW_PHRASE
            tables.append((flag | (state * np.uint32(alphabet) + np.uint32(offset))).ravel())
            roots.append(offset)
            sizes.append(max(2, len(symbols)))
            offset += table.size
        return cls(languages, symbol_of, np.concatenate([np.zeros(0, np.uint32), *tables]), np.array(roots, np.uint32), np.array(sizes))

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and the letters of each text.

        Texts are parsed side by side in segments of ``SEGMENT`` symbols; a phrase that meets a
        segment's end is closed there, in every language alike.
        """
        codes = [code_points(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
        symbols = self.symbol_of[np.concatenate(codes)] if codes else np.zeros(0, np.uint8)
        letters = np.bincount(owner[symbols != 1], minlength=len(texts))
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 1) | (symbols[:-1] != 1) | (owner[1:] != owner[:-1])
        owner, symbols = owner[keep], symbols[keep]
        size = np.bincount(owner, minlength=len(texts))
        first = np.cumsum(size) - size
        pieces = -(-size // SEGMENT)
        piece_owner = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(piece_owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = first[piece_owner] + number * SEGMENT
        length = np.minimum(SEGMENT, size[piece_owner] - number * SEGMENT)
        order = np.argsort(-length, kind="stable")
        at, length, piece_owner = at[order], length[order], piece_owner[order]
        active = np.searchsorted(-length, -np.arange(SEGMENT), side="left")
        state = np.repeat(self.roots[:, None], len(at), axis=1)
        count = np.ones(state.shape, np.int32)
        for step in range(int(length[0]) if len(length) else 0):
            n = active[step]
            move = self.table[state[:, :n] + symbols[at[:n] + step]]
            count[:, :n] += (move >> np.uint32(31)).astype(np.int32)
            state[:, :n] = move & ~_NEW_PHRASE
        total = np.stack([np.bincount(piece_owner, c, minlength=len(texts)) for c in count], axis=1)
        return total, letters

    def set_limit(self, texts: list[str]) -> None:
        """Take ``limit`` from texts in the model's languages that were not learned from.

        It lies halfway between the phrases per letter that nearly all of them stay below and 1,
        which a text reaches when no letter of it was ever seen.
        """
        if texts and self.languages:
            self.limit = (1 + min(1.0, float(np.quantile(_per_letter(*self.phrases(texts)), 0.95)))) / 2

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language needing the fewest phrases, how sure that is (0 to 1), and whether the
        text is in one of the languages at all.

        A phrase costs the logarithm of the model text's length, so ``score`` is the share of the
        best language when every language gets the weight ``exp(-cost)``. It only compares the
        languages; whether any fits is told by the phrases per letter.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        phrases, letters = self.phrases(texts)
        cost = phrases * np.log(self.sizes)
        best = cost.min(axis=1, keepdims=True)
        score = 1 / np.exp(np.minimum(0, best - cost)).sum(axis=1)
        names = np.array(self.languages, object)[cost.argmin(axis=1)]
        names[letters == 0] = UNDETERMINED
        score[letters == 0] = 0
        return names.tolist(), score, (letters > 0) & (_per_letter(phrases, letters) < self.limit)


def _per_letter(phrases: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Phrases per letter in the language that needs the fewest; the one that opens a text is free."""
    return (phrases.min(axis=1) - 1) / np.maximum(1, letters)


def code_points(text: str) -> np.ndarray:
    """Code points as integers; beyond U+FFFF letters count as ``_RARE_LETTER``, others as U+FFFF."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    high = codes > 65535
    if high.any():
        distinct, at = np.unique(codes[high], return_inverse=True)
        codes = codes.copy()
        codes[high] = np.array([_RARE_LETTER if chr(c).isalpha() else 65535 for c in distinct.tolist()], np.uint32)[at]
    return codes


def fit_languages(
    docs: DataFrame, usable: Column | None = None, chars_per_language: int = 40_000, rows_per_language: int = 200
) -> LanguageModel:
    """Fit on a bounded sample of the rows of ``docs`` (text, lang) that have both.

    Of each language, about ``rows_per_language`` distinct texts with the lowest hashes are fetched,
    and always one at least, each at most ``chars_per_language // 20`` characters from its middle.
    Up to ``chars_per_language`` of them are learned from. Every fifth text is left out, to tell from
    it how well texts in the language fit.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if usable is not None:
        rows = rows.where(usable)
    rows = rows.select("lang", "text")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # All copies of a text are drawn together, so texts are counted, not rows.
    facts = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"), F.min(drawn).alias("least"))
    shares = {r["lang"]: max(r["least"], rows_per_language / max(1, r["texts"])) for r in facts.collect()}
    part = chars_per_language // 20
    share = F.lit(-1.0)
    for name, most in shares.items():
        share = F.when(F.col("lang") == name, most).otherwise(share)
    middle = F.greatest(F.lit(1), ((F.char_length("text") - part) / 2).cast("int"))
    picked = rows.where(drawn <= share).select("lang", F.substring(F.col("text"), middle, F.lit(part)).alias("text"))
    samples: dict[str, list[str]] = {name: [] for name in shares}
    for r in sorted(picked.distinct().collect()):
        samples[r["lang"]].append(r["text"])
    # Equal amounts of text keep the languages' phrase lengths comparable.
    learned = {name: [t for i, t in enumerate(texts) if i % 5 < 4] for name, texts in samples.items() if texts}
    model = LanguageModel.fit({name: " ".join(texts)[:chars_per_language] for name, texts in learned.items()})
    model.set_limit([t for texts in samples.values() for t in texts[4::5]])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns lang_pred, score and known, from whole texts alone.

    ``known`` is false for texts that fit none of the languages. A null text or one without a
    letter gets ``und`` and score 0. Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, known boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = []
            values = batch.fillna("").tolist()
            start, size = 0, 0
            for i, t in enumerate(values):
                size += len(t)
                if size > 1_000_000 or i == len(values) - 1:
                    names, score, known = shared.value.predict(values[start : i + 1])
                    parts.append(pd.DataFrame({"lang_pred": names, "score": score, "known": known}))
                    start, size = i + 1, 0
            yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": [], "known": []})

    others = [docs[c] for c in docs.columns if c.lower() not in ("lang_pred", "score", "known")]
    predicted = docs.select(F.struct(*others).alias("row"), predict(docs["text"]).alias("language"))
    return predicted.select("row.*", "language.*")


def held_out() -> Column:
    """A fixed fifth of the documents, by doc_id, that is never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out."""
    docs = read_documents(spark, tables_dir)
    learn = ~F.coalesce(held_out(), F.lit(False))
    model = fit_languages(docs, learn)
    text = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return identify_languages(text, model).drop("text", "known")
