"""Byte-level BPE as a deterministic transducer, compiled from a tokenizer file.

A pair of tokens is *stable* when merging their joined bytes gives the same pair
back. A token sequence is what the merge list makes of a text exactly when every
neighbouring pair is stable, so the last token of each prefix can be found from
the prefix before it. What later bytes may still need is finite: the vocabulary
tokens that are begun but not complete, each with the token before it. For counting,
that set is the machine's state. States and transitions are built when first met and
kept; a transition holds the next state and the change of the token count.

Encoding keeps the last tokens of recent prefixes for its output, so its state is only
the longest begun token. Those states are the vocabulary's own prefixes: their number
does not grow with the texts, and neither does the memory of a worker.

Texts are first split by the tokenizer's pattern; the machine starts anew in each
piece. Only byte-level BPE files without normalizer or prefix space are accepted.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from hashlib import sha256

import regex

#: The split pattern of byte-level BPE files, and a faster form for texts without
#: the characters in _RARE, whose classes Python's own re module groups differently.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_FAST_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NUMERALS = "".join(chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) in ("No", "Nl"))
_RARE = re.compile(f"[\x1c-\x1f{re.escape(_NUMERALS)}\U00010000-{chr(sys.maxunicode)}]")
#: Splitting before white space that follows other text never changes the pieces. The
#: pattern of the tokenizer does not count the four separators from 1c as white space.
RESTART = re.compile(r"(?<=\S)[^\S\x1c-\x1f]")
PIECE_CHARS = 1 << 18
MAX_STATES = 200_000
MAX_PAIRS = 100_000
MAX_WORDS = 100_000
LONG_WORD = 256
_ZERO = 1 << 27


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _begun(node: int, before: int, count: int) -> int:
    """An entry of a state as one number, to keep states small."""
    return node << 60 | (before + 1) << 28 | (count + _ZERO)


class Words(dict):
    """Results by word, computed when first asked for.

    When full, the words since the last time become the older half, which is dropped
    at the next time; a word met again in between moves back, so frequent words stay.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, word):
        value = self.older.get(word) or self.compute(word.encode())
        if len(word) <= LONG_WORD:
            if len(self) >= MAX_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


class TokenMachine:
    def __init__(self, spec: str):
        file = json.loads(spec)
        before = file.get("pre_tokenizer") or {}
        if file["model"].get("type", "BPE") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or file.get("normalizer"):
            raise ValueError("only byte-level BPE files without normalizer and prefix space are supported")
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        ids = {bytes(alphabet[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.bytes_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        self.id_bytes = {i: i.to_bytes(4, "little") for i in self.bytes_of}
        self.size = {i: len(t) for t, i in ids.items()}
        #: Bytes that must be seen beyond a point before no open token can cross it.
        self.lookahead = max(self.size.values())
        self.single = [ids[bytes([b])] for b in range(256)]
        #: Rank of each merge, and by token: the rank that makes it (-1: a single byte) and its two parts.
        self.ranks, self.made = {}, {i: (-1, i, i) for i in self.single}
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (bytes(alphabet[c] for c in part) for part in (left, right))
            whole, left, right = ids[left + right], ids[left], ids[right]
            if whole in self.made or left not in self.made or right not in self.made:
                raise ValueError("each token must have one merge, listed after those of its parts")
            self.ranks[left, right], self.made[whole] = rank, (rank, left, right)
        self.child, self.token, self.open = {}, [-1], [True]
        for text, i in ids.items():
            node = 0
            for b in text:
                self.open[node] = True
                below = self.child.setdefault(node << 8 | b, len(self.token))
                if below == len(self.token):
                    self.token.append(-1)
                    self.open.append(False)
                node = below
            self.token[node] = i
        self._link_suffixes()
        self.forget()

    def _link_suffixes(self) -> None:
        """For each node, the longest other node and the longest token that its bytes end in.

        ``shorter`` leads from a token to the next shorter one that it ends in.
        """
        self.link, self.longest, self.shorter = [0] * len(self.token), [-1] * len(self.token), {}
        below = [[] for _ in self.token]
        for step, to in self.child.items():
            below[step >> 8].append((step & 255, to))
        level = [0]
        while level:
            for node in level:
                for byte, to in below[node]:
                    if node:
                        self.link[to] = self.follow(self.link[node], byte)
                    token, rest = self.token[to], self.longest[self.link[to]]
                    self.longest[to] = rest if token < 0 else token
                    if token >= 0:
                        self.shorter[token] = rest
            level = [to for node in level for _, to in below[node]]

    def follow(self, node: int, byte: int) -> int:
        """The longest begun token after one more byte; every byte alone begins one."""
        while (to := self.child.get(node << 8 | byte)) is None:
            node = self.link[node]
        return to

    def forget(self) -> None:
        """Give back what was learned from texts; a Python process may live on for other work."""
        self.reset()
        self.counts, self.ids = Words(self.count_word), Words(self.encode_word)

    def reset(self) -> None:
        start = (_begun(0, -1, 0),)
        self.states, self.state_id, self.moves, self.stable = [start], {start: 0}, {}, {}

    def is_stable(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the same two tokens.

        Merges are undone latest first. The tokens then at the boundary would have been
        joined if their merge ranks before the ones that joined them to their own sides;
        of equal merges, the one further left is made first.
        """
        pair = left << 32 | right
        known = self.stable.get(pair)
        if known is not None:
            return known
        ranks, made = self.ranks, self.made
        left_until = right_until = never = len(ranks)
        while True:
            rank = ranks.get((left, right), never)
            if rank < left_until and rank <= right_until:
                stable = False
                break
            (left_rank, _, left_end), (right_rank, right_start, _) = made[left], made[right]
            if left_rank == right_rank == -1:
                stable = True
                break
            if left_rank > right_rank:
                left, left_until = left_end, left_rank
            else:
                right, right_until = right_start, right_rank
        if len(self.stable) >= MAX_PAIRS:
            self.stable.clear()
        self.stable[pair] = stable
        return stable

    def compile_move(self, state: int, byte: int) -> tuple[int, int]:
        """(next state, change of the token count) after one more byte.

        A state lists the begun tokens, longest first: the node in the vocabulary's
        prefix tree, the token before it, and the count there less the count now.
        """
        begun, last, change = [], None, 0
        for entry in self.states[state]:
            node, before, count = entry >> 60, (entry >> 28 & 0xFFFFFFFF) - 1, (entry & 0xFFFFFFF) - _ZERO
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if last is None and token >= 0 and (before < 0 or self.is_stable(before, token)):
                last, change = token, count + 1
            if self.open[node]:
                begun.append((node, before, count))
        after = (*(_begun(node, before, count - change) for node, before, count in begun), _begun(0, last, 0))
        to = self.state_id.setdefault(after, len(self.states))
        if to == len(self.states):
            self.states.append(after)
        move = self.moves[state << 8 | byte] = (to, change)
        return move

    def count_word(self, word: bytes) -> int:
        """Sum of the counts on the path of ``word`` through the machine."""
        if len(self.states) > MAX_STATES:
            self.reset()
        state = total = 0
        moves = self.moves
        for b in word:
            state, change = moves.get(state << 8 | b) or self.compile_move(state, b)
            total += change
        return total

    def stream_word(self, word: bytes) -> Iterator[list[int]]:
        """Tokens of ``word`` in runs, each emitted once no later byte can change it.

        Kept are the last tokens of the prefixes that are not settled yet. All tokens
        still open begin within ``lookahead`` bytes; where the paths back from those
        bytes meet, everything before is settled.
        """
        node, last, settled = 0, [], 0
        size = self.size
        for begin in range(0, len(word), self.lookahead):
            node = self._read(word[begin : begin + self.lookahead], node, last)
            at = settled + len(last)
            if len(last) >= 8 * self.lookahead:
                paths = set(range(at - self.lookahead, at + 1))
                while len(paths) > 1:
                    end = max(paths)
                    paths.remove(end)
                    paths.add(end - size[last[end - settled - 1]] if end > settled else settled)
                meet = paths.pop()
                if meet > settled:
                    yield self._back(last, meet - settled)
                    del last[: meet - settled]
                    settled = meet
        yield self._back(last, len(last))

    def _read(self, part: bytes, node: int, last: list[int]) -> int:
        """Append the last token of each prefix that ends in ``part``; the node after it.

        A token that starts the word always fits; of the others, the longest that is
        stable with the token before it.
        """
        size, child, longest, shorter, stable = self.size, self.child, self.longest, self.shorter, self.stable
        for at, b in enumerate(part, len(last) + 1):
            node = child.get(node << 8 | b) or self.follow(node, b)
            token = longest[node]
            while before := at - size[token]:
                left = last[before - 1]
                fits = stable.get(left << 32 | token)
                if fits or fits is None and self.is_stable(left, token):
                    break
                token = shorter[token]
            last.append(token)
        return node

    def _back(self, last: list[int], end: int) -> list[int]:
        tokens = []
        while end > 0:
            tokens.append(last[end - 1])
            end -= self.size[last[end - 1]]
        return tokens[::-1]

    def encode_word(self, word: bytes) -> bytes:
        one = self.id_bytes.__getitem__
        if len(word) <= self.lookahead:
            last = []
            self._read(word, 0, last)
            return b"".join(map(one, self._back(last, len(last))))
        return b"".join(b"".join(map(one, run)) for run in self.stream_word(word))

    def pieces(self, text: str) -> Iterator[list[str] | int]:
        """Words of ``text`` in lists of bounded length; a special token as its id."""
        parts = [text] if not self.special or not any(s in text for s in self.special) else self.special_split.split(text)
        for part in parts:
            if part in self.special:
                yield self.special[part]
                continue
            at = 0
            while at < len(part):
                cut = RESTART.search(part, at + PIECE_CHARS) if len(part) - at > PIECE_CHARS else None
                end = cut.start() if cut else len(part)
                piece = part[at:end]
                yield (SPLIT if _RARE.search(piece) else _FAST_SPLIT).findall(piece)
                at = end

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        one = self.counts.__getitem__
        return sum(1 if isinstance(p, int) else sum(map(one, p)) for p in self.pieces(text))

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        one = self.ids.__getitem__
        return b"".join(int(p).to_bytes(4, "little") if isinstance(p, int) else b"".join(map(one, p)) for p in self.pieces(text))


_MACHINES: dict[str, TokenMachine] = {}


def token_machine(spec: str) -> TokenMachine:
    """The machine of a tokenizer file's content, compiled once per Python process."""
    key = sha256(spec.encode()).hexdigest()
    if key not in _MACHINES:
        _MACHINES.clear()
        _MACHINES[key] = TokenMachine(spec)
    return _MACHINES[key]
