"""Bounded memories of a Python worker, kept from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

_KEPT: dict[Hashable, Any] = {}


def per_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object built for ``key`` in this worker process; only the latest few are kept."""
    if key not in _KEPT:
        if len(_KEPT) >= 4:
            _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


class WordMemo(dict):
    """Remembers a function of short strings; forgets everything when it is full.

    Words can be looked up one by one, or learned by the batch beforehand.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], most: int = 1_500_000, longest: int = 48):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, word: str) -> Any:
        value = next(iter(self.compute([word])))
        if len(word) <= self.longest:
            self[word] = value
        return value

    def learn(self, texts: list[list[str]]) -> None:
        """Compute the words of some texts that are not known yet, all at once."""
        if len(self) > self.most:
            self.clear()
        new = [word for word in set().union(*texts) - self.keys() if len(word) <= self.longest]
        if new:
            self.update(zip(new, self.compute(new)))


def some_at_a_time(texts: Iterable[str], most: int = 2_000_000) -> Iterator[list[str]]:
    """Lists of texts with about ``most`` characters together; a longer text comes alone."""
    held: list[str] = []
    size = 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held
