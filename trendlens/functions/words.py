"""Title tokenization and keyword extraction."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common English words that never count as keywords.
STOP_WORDS = tuple(
    "the a an and or but in on at to for of with by from is are was were be been being "
    "have has had new this that".split()
)


def split_words(text: Column | str) -> Column:
    """Lowercase the text and split on spaces, keeping punctuation and empty tokens."""
    return F.split(F.lower(text), " ")


def ascii_words(text: Column | str) -> Column:
    """Lowercase the text and extract runs of ASCII letters, digits and underscores."""
    # In Java, \w matches exactly these characters and is much faster than an explicit class.
    return F.regexp_extract_all(F.lower(text), F.lit(r"\w+"), 0)


def ascii_words_and_separators(text: Column | str) -> Column:
    """Like `ascii_words`, but keep separators so the tokens concatenate to the lowercased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\w+|\W+"), 0)


def is_ascii_word(text: Column) -> Column:
    """Check whether the text is a single token that `ascii_words` could return."""
    return text.rlike(r"\A[a-z0-9_]+\z")


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing punctuation and whitespace to single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


@dataclass(frozen=True)
class KeywordRule:
    """A keyword has at least `min_length` code points and is not a stop word."""

    min_length: int = 4
    stop_words: Sequence[str] = STOP_WORDS

    def __post_init__(self) -> None:
        object.__setattr__(self, "stop_words", tuple(self.stop_words))

    def accepts(self, word: Column) -> Column:
        """Check whether a lowercase word is a keyword."""
        return (F.length(word) >= self.min_length) & ~word.isin(*self.stop_words)

    def keyword_set(self, text: Column | str) -> Column:
        """Return the distinct keywords in the text."""
        return F.array_distinct(F.filter(split_words(text), self.accepts))


DEFAULT_RULE = KeywordRule()
