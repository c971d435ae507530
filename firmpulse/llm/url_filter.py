"""Allow or block URLs by matching all wildcard rules in parallel (Baeza-Yates and Gonnet's Shift-And).

Each character of each rule is one bit in a bitmask spanning multiple 64-bit words. One shift and two ANDs
per URL character advance all rules at once, and NumPy vectorizes that step across many URLs.
There is no backtracking, so all URLs of a given length cost the same.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, regexp_extract, translate

from firmpulse.llm.batches import (
    to_utf8_bytes,
    to_struct_array,
    sizes_to_offsets,
    map_texts,
)
from firmpulse.operators.partitions import prepare_for_python_udf

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Separates host and path in a canonical URL. Neither can contain it, and no wildcard matches it.
_HOST_PATH_SEPARATOR = "#"
_MAX_AUTOMATON_BYTES = 64 * 2**20
_STATE_WORDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any sequence of characters, ``?`` matches one, and a backslash escapes the next.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        host_glob = (
            f"{self.host.encode().lower().decode()}{_HOST_PATH_SEPARATOR}{self.path}*"
        )
        return host_glob, f"*.{host_glob}"


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Lowercases A-Z; empty if absent."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end. Empty if absent."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], otherwise: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` name and the ``verdict`` for every row.

    The longest matching rule takes precedence; ties prefer block rules, then sort by name. If no rule matches,
    ``rule`` is null and the verdict is ``otherwise``. A null ``url``, or one without ``://``, has an empty
    host and path. Duplicate rows and rows with a null id are evaluated like any other.
    """
    urls = prepare_for_python_udf(pages.select("page_id", "url"))
    ranked = sorted(
        set(rules),
        key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name, rule.host),
    )
    names = pa.array([*(rule.name for rule in ranked), None], pa.string())
    outcomes = to_struct_array(
        rule=names, verdict=[*(rule.verdict for rule in ranked), otherwise]
    )
    automaton = GlobAutomaton([glob for rule in ranked for glob in rule.globs])
    rules_bc = pages.sparkSession.sparkContext.broadcast((automaton, outcomes))

    def match_rules(canonical: pa.Array) -> pa.Array:
        glob_idx = rules_bc.value[0].first_matches(
            [url.decode(errors="replace") for url in to_utf8_bytes(canonical)]
        )
        return rules_bc.value[1].take(glob_idx // 2)

    outcome = map_texts(
        concat_ws(_HOST_PATH_SEPARATOR, "host", "path"),
        match_rules,
        "rule string, verdict string",
    )
    parsed_urls = urls.select(
        "page_id", extract_host("url").alias("host"), path_of("url").alias("path")
    )
    return parsed_urls.withColumn("outcome", outcome).select(
        *parsed_urls.columns, "outcome.*"
    )


class GlobAutomaton:
    """Bit-parallel NFA over many globs. Each has a start state and one state per character; ``*`` is a self-loop."""

    def __init__(self, globs: Sequence[str]):
        patterns = [re.findall(r"(?s)\\?.", glob) for glob in globs]
        literals = sorted(
            {
                _HOST_PATH_SEPARATOR,
                *(token[-1] for tokens in patterns for token in tokens),
            }
        )
        state_offsets = sizes_to_offsets(
            [len(tokens) - tokens.count("*") + 1 for tokens in patterns]
        )
        self._n_words = state_offsets[-1] // 64 + 1
        if 16 * (len(literals) + 1) * self._n_words > _MAX_AUTOMATON_BYTES:
            raise ValueError(
                "These rules are too many to send to every task; apply them in several passes"
            )

        literal_states: dict[str, list[int]] = {literal: [] for literal in literals}
        any_char_states, loop_states = [], []
        for state, tokens in zip(state_offsets.tolist(), patterns):
            for token in tokens:
                state += token != "*"
                {"*": loop_states, "?": any_char_states}.get(
                    token, literal_states[token[-1]]
                ).append(state)

        # The transition tables have one row per literal, plus a final row for all other characters.
        matches_wildcard = np.array(
            [literal != _HOST_PATH_SEPARATOR for literal in [*literals, None]]
        )[:, None]
        self._enter = np.stack(
            [self._mask(states) for states in [*literal_states.values(), []]]
        )
        self._enter |= matches_wildcard * self._mask(any_char_states)
        self._stay = matches_wildcard * self._mask(loop_states)
        self._literals = np.array(list(map(ord, literals)))
        self._finals = state_offsets[1:] - 1
        self._initial, self._accepting = self._mask(state_offsets[:-1]), self._mask(
            self._finals
        )

    def first_matches(self, texts: list[str]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        step = max(1, _STATE_WORDS_PER_BATCH // self._n_words)
        return np.concatenate(
            [
                self._run(texts[start : start + step])
                for start in range(0, len(texts), step)
            ]
        )

    def _mask(self, states: Sequence[int]) -> np.ndarray:
        bits = np.zeros(64 * self._n_words, bool)
        bits[states] = True
        return np.packbits(bits, bitorder="little").view("<u8")

    def _run(self, texts: list[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        rows = np.searchsorted(self._literals, code_points)
        rows[self._literals.take(rows, mode="clip") != code_points] = len(
            self._literals
        )

        # Sort by descending length so the texts with characters remaining always form a prefix of the batch.
        lengths = np.array(list(map(len, texts)))
        order = np.argsort(-lengths)
        starts = sizes_to_offsets(lengths)[order]
        states = np.tile(self._initial, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()
        ):
            row = rows[starts[:n_active] + position]
            active = states[:n_active]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:n_active] = shifted & self._enter[row] | active & self._stay[row]

        accepted = (states & self._accepting)[np.argsort(order)]
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_idx]
        first_state = 64 * word_idx + np.bitwise_count(~bits & bits - 1)
        return np.where(
            bits != 0, np.searchsorted(self._finals, first_state), len(self._finals)
        )
