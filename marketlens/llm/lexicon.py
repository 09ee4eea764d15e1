"""A lexicon of terms that also finds misspelled ones."""

from __future__ import annotations

from collections.abc import Iterable

PLAIN, FUZZY = 1, 2


def edits_allowed(term: str) -> int:
    """Short terms must be spelled right, as too many other words are near them; so must stems."""
    return 0 if len(term) < 5 or term.endswith("*") else 1


class Lexicon(dict):
    """Maps a word to None or to (kind, term); each word is looked up once.

    ``terms`` are whole words, or stems if they end with ``*``.  The terms form a trie.  A word's
    Levenshtein automaton runs over it: its state after some letters of a term holds the edits needed to
    match them with each start of the word, and a branch ends where all of them are too many.  Stems
    match without edits only.
    """

    def __init__(self, terms: Iterable[str], most_words: int = 500_000):
        self.trie: dict = {}
        self.most_words = most_words
        self.near: set[tuple[str, int]] = set()
        for term in terms:
            node = self.trie
            for letter in term:
                # ``most`` is the highest number of edits that any term below a node allows.
                node["most"] = max(node.get("most", 0), edits_allowed(term))
                node = node.setdefault(letter, {})
            node[""] = term
            if edits_allowed(term):
                # One edit leaves the first two letters or the last three as they are.
                self.near |= {(end, len(term) + n) for end in (term[:2], term[-3:]) for n in (-1, 0, 1)}

    def __missing__(self, word: str) -> tuple[int, str] | None:
        if len(self) >= self.most_words:
            self.clear()
        letters = word.strip(".,;:!?\"'()[]«»“”„‘’*_-").lower()
        self[word] = found = self._find(letters) if len(letters) > 2 else None
        return found

    def _find(self, word: str) -> tuple[int, str] | None:
        node = self.trie
        for letter in word:
            if "*" in node:
                return PLAIN, node["*"][""]
            node = node.get(letter)
            if node is None:
                break
        else:
            if "" in node or "*" in node:
                return PLAIN, node[""] if "" in node else node["*"][""]
        if (word[:2], len(word)) not in self.near and (word[-3:], len(word)) not in self.near:
            return None
        best = None
        stack = [(self.trie, tuple(range(len(word) + 1)))]
        while stack:
            node, edits = stack.pop()
            for letter, below in node.items():
                if letter == "":
                    if edits[-1] <= edits_allowed(below) and (best is None or (edits[-1], below) < best):
                        best = edits[-1], below
                elif letter != "*" and letter != "most":
                    state = [edits[0] + 1]
                    for k, other in enumerate(word):
                        state.append(min(edits[k] + (other != letter), edits[k + 1] + 1, state[k] + 1))
                    if min(state) <= below.get("most", 1):
                        stack.append((below, tuple(state)))
        return best and (FUZZY, best[1])
