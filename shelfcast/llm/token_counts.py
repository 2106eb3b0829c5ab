"""Count tokens under a SentencePiece BPE model without materialising them.

Each word is stored as a linked list of characters, with adjacent pairs in a min-heap ordered by rank. The
lowest-ranked pair is merged until the heap is empty. The token count is the number of initial symbols minus the
number of merges. No shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.tasks import annotate
from shelfcast.llm.vocabulary_files import read_vocabulary

# Pre-tokenization patterns for normalised text, where U+2581 represents a space. A pattern is safe for a model if it
# splits none of its pieces, since no merge can then cross a word boundary. Finer splits give fewer distinct words.
_LATIN = "A-Za-zÀ-ÖØ-öø-ʯḀ-ỿ"
_WORD_PATTERNS = (f"▁*+(?:[{_LATIN}]+|[^▁{_LATIN}]+)|▁+", "▁*+[^▁]+|▁+", "(?s).+")
# Together these limits bound the per-task memory of the token count cache.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class PieceVocabulary:
    """Merge ranks by piece; lower ranks merge first. The model is retained only for text normalisation."""

    ranks: dict[str, float]
    word_pattern: re.Pattern
    model: SentencePieceProcessor

    @classmethod
    def load(
        cls, name: str = "piece_bpe_32k.model", folder: str | None = None
    ) -> PieceVocabulary:
        """Load a BPE model, which must have byte fallback and no user-defined symbols."""
        model = SentencePieceProcessor(model_proto=read_vocabulary(name, folder))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            idx
            for idx in range(len(model))
            if not any(check(idx) for check in reserved_checks)
        ]
        ranks = {model.id_to_piece(idx): -model.get_score(idx) for idx in piece_ids}
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{name} has no byte fallback")
        patterns = map(re.compile, _WORD_PATTERNS)
        return cls(
            ranks,
            next(pattern for pattern in patterns if all(map(pattern.fullmatch, ranks))),
            model,
        )


def count_tokens(
    docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each row's full text, excluding BOS and EOS tokens.

    Null or empty text counts as 0, and special token strings are treated as plain text. Rows are processed
    independently, so duplicates and null ids are preserved and empty input gives empty output. An existing
    `n_tokens` column is overwritten. Texts are never chunked and need tens of bytes of task memory per input byte.
    """
    cache = _TokenCountCache(vocabulary.ranks)
    split_words = vocabulary.word_pattern.findall

    def count_batch(texts: pa.Array) -> list[list[int]]:
        normalized = (
            vocabulary.model.normalize(text or "") for text in texts.to_pylist()
        )
        return [[sum(map(cache.__getitem__, split_words(text))) for text in normalized]]

    return annotate(docs, text, count_batch, "n_tokens long")


def count_merges(word: str, ranks: dict[str, float]) -> int:
    """Count the BPE merges in a word. Symbols are indexed by start offset, and the leftmost pair wins rank ties."""
    size, get_rank = len(word), ranks.get
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, None, left
        if left and (rank := get_rank(word[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], left, end))
        if end < size and (rank := get_rank(word[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, end, next_pos[end]))
    return merges


class _TokenCountCache(dict):
    """Bounded per-task cache of token counts by word. Out-of-vocabulary characters fall back to UTF-8 bytes."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.characters = {piece for piece in ranks if len(piece) == 1}

    def __missing__(self, word: str) -> int:
        num_symbols = len(word)
        if not self.characters.issuperset(word):
            num_symbols += sum(
                len(character.encode()) - 1
                for character in word
                if character not in self.characters
            )
        num_tokens = num_symbols - count_merges(word, self.ranks)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = num_tokens
        return num_tokens
