"""Single-pass byte-pair encoding of a word, using dynamic programming over its prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, i.e. encoding the pair's
concatenated text yields the same two tokens (Berglund and van der Merwe, 2023). Of the tokens ending at a position,
exactly one is thus compatible with the preceding prefix's last token. An automaton with suffix links enumerates them.
"""

from typing import NamedTuple

_NONE = -1


class PrefixBpe(NamedTuple):
    """A vocabulary stored as merge trees and an automaton. Lists are indexed by token or state; pairs are packed ints.

    Each state is a token prefix. ``suffix_link`` maps a state to its longest proper suffix that is also a state,
    ``longest`` maps a state to its longest suffix token, and ``shorter`` maps a token to its next-longest suffix token.
    """

    symbol: dict[str, int]
    last_symbol: dict[str, int]
    parts: list[tuple[int, int] | None]
    rank: list[int]
    length: list[int]
    merge_rank: dict[int, int]
    edges: dict[int, int]
    suffix_link: list[int]
    longest: list[int]
    shorter: list[int]

    @classmethod
    def of(
        cls,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        end_of_word_suffix: str = "",
    ) -> "PrefixBpe":
        """Build an encoder from a vocabulary and its merges. Each token must come from one merge of earlier tokens."""
        size = max(vocabulary.values()) + 1
        symbol = {text: token for text, token in vocabulary.items() if len(text) == 1}
        last_symbol = {text: vocabulary[text + end_of_word_suffix] for text in symbol}
        bpe = cls(
            symbol,
            last_symbol,
            [None] * size,
            [_NONE] * size,
            [1] * size,
            {},
            {},
            [0],
            [_NONE],
            [_NONE] * size,
        )
        token_symbols = {
            token: (token,) for token in (*symbol.values(), *last_symbol.values())
        }
        seen_tokens = set(token_symbols)
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if token in seen_tokens or not {left, right} <= seen_tokens:
                raise ValueError(
                    f"The merge of {first!r} and {second!r} does not make a new token of earlier ones"
                )
            seen_tokens.add(token)
            # A token with incompatible parts is unreachable because an earlier merge always takes precedence.
            if (
                left in token_symbols
                and right in token_symbols
                and bpe.are_compatible(left, right)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                bpe.parts[token], bpe.rank[token], bpe.length[token] = (
                    (left, right),
                    rank,
                    len(token_symbols[token]),
                )
                bpe.merge_rank[left * size + right] = rank
        bpe._build_automaton(token_symbols)
        return bpe

    def _build_automaton(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        size = len(self.rank)
        token_ids = {symbols: token for token, symbols in token_symbols.items()}
        state_ids = {(): 0}
        for prefix in sorted(
            {
                symbols[: end + 1]
                for symbols in token_ids
                for end in range(len(symbols))
            },
            key=len,
        ):
            state_ids[prefix] = len(state_ids)
            self.edges[state_ids[prefix[:-1]] * size + prefix[-1]] = state_ids[prefix]
            link = next(
                state_ids[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in state_ids
            )
            self.suffix_link.append(link)
            self.longest.append(token_ids.get(prefix, self.longest[link]))
            if prefix in token_ids:
                self.shorter[token_ids[prefix]] = self.longest[link]

    def are_compatible(self, left: int, right: int) -> bool:
        """Return True if no merge across the token boundary takes precedence over the merges that build the tokens.

        Merges are undone in reverse rank order. For equal ranks, the leftmost merge takes precedence.
        """
        rank = self.rank
        size = len(self.rank)
        rank_limit = len(self.rank)
        while self.merge_rank.get(left * size + right, rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], self.parts[left][1]
            elif rank[right] != _NONE:
                rank_limit = rank[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str, pair_cache: dict[int, bool]) -> list[int]:
        """Encode a non-empty word in the vocabulary's alphabet to ids. ``pair_cache`` memoizes compatibility checks."""
        edges = self.edges
        links = self.suffix_link
        longest = self.longest
        shorter = self.shorter
        length = self.length
        size, state, last_tokens = len(length), 0, [_NONE]
        for symbol in [
            *map(self.symbol.__getitem__, word[:-1]),
            self.last_symbol[word[-1]],
        ]:
            while (next_state := edges.get(state * size + symbol)) is None:
                state = links[state]
            state = next_state
            token = longest[state]
            while (prev_token := last_tokens[-length[token]]) != _NONE:
                is_compatible = pair_cache.get(pair_key := prev_token * size + token)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self.are_compatible(
                        prev_token, token
                    )
                if is_compatible:
                    break
                token = shorter[token]
            last_tokens.append(token)

        ids, end = [], len(word)
        while end:
            ids.append(last_tokens[end])
            end -= length[last_tokens[end]]
        return ids[::-1]
