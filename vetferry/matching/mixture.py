"""Estimate match probabilities for pairs of client records without labelled data.

This is the record-linkage model of Fellegi and Sunter (1969), fitted by expectation maximisation. It adds a third
class for relatives, whose records agree on many of the same traits as true matches:

- unrelated clients agree only by chance, at rates measured on the data beforehand;
- relatives share the family name and tend to share pets, but agree on other traits only by chance;
- true matches (records of the same person) agree at rates that are estimated here.

The input is the pair count per agreement pattern, which has a few thousand rows at most.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

NAME_MATCHES = ("exact", "one_edit", "family_only", "unnamed")
TRAITS = ("pets", "vets", "bills")

# Assumed fraction of people recorded under two given names. Unlabelled data cannot distinguish them from relatives.
RENAMED_SHARE = 0.01

# Keeps agreement rates above chance, so a shared trait is always evidence of a match, even with very little data.
_MIN_OVERLAP_SHARE = 0.001

_INITIAL_RATES = np.array([0.7, 0.3, 0.1])
_IS_HOUSEHOLD_TRAIT = np.array([True, False, False])
_MAX_ITERATIONS = 500


def estimate_match_probabilities(
    patterns: pd.DataFrame, chance_rates: Mapping[str, float], client_count: int
) -> np.ndarray:
    """Return, for each agreement pattern, the probability that a pair with that pattern is the same person.

    Each pattern has `name_match`, a value of 'shared', 'none' or 'unknown' per trait, `namesakes` (the expected number
    of clients with the same name in the other systems) and `pairs` (the pair count). `chance_rates` gives how often
    unrelated clients agree on each trait and on the 'given' name. `client_count` is the number of client records.
    """
    pair_counts = patterns["pairs"].to_numpy(float)
    name_level = patterns["name_match"].map(NAME_MATCHES.index).to_numpy(int)
    is_shared = (patterns[list(TRAITS)] == "shared").to_numpy(bool)
    is_known = (patterns[list(TRAITS)] != "unknown").to_numpy(bool)
    u_probs = np.clip([chance_rates[trait] for trait in TRAITS], 1e-12, 0.999)
    # Pairs without a name match are candidates only if they share a trait, so they would bias the estimated rates.
    is_name_match = name_level < NAME_MATCHES.index("family_only")
    is_family_only = name_level == NAME_MATCHES.index("family_only")
    min_m_probs = u_probs + (1 - u_probs) * _MIN_OVERLAP_SHARE

    def likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(is_known, np.where(is_shared, rates, 1 - rates), 1).prod(axis=1)

    namesakes = patterns["namesakes"].to_numpy(float)
    is_one_edit = name_level == NAME_MATCHES.index("one_edit")
    match_prob = np.where(is_name_match, 0.9, 0.0)
    relative_prob = np.where(is_name_match, 0.0, 0.9)
    for _ in range(_MAX_ITERATIONS):
        weights = pair_counts * match_prob * is_name_match
        m_probs = np.maximum(
            (weights @ is_shared + _INITIAL_RATES) / (weights @ is_known + 1),
            min_m_probs,
        )
        exact, one_edit, *_ = np.bincount(name_level, weights, len(NAME_MATCHES)) + 0.1
        match_score = np.array(
            [exact, one_edit, exact * RENAMED_SHARE, exact + one_edit]
        )[name_level] * likelihood(m_probs)

        relative_pairs = (pair_counts * relative_prob)[is_family_only].sum() / m_probs[
            TRAITS.index("pets")
        ]
        relative_score = relative_pairs * np.where(
            is_name_match, chance_rates["given"], 1
        )
        relative_score = relative_score * likelihood(
            np.where(_IS_HOUSEHOLD_TRAIT, m_probs, u_probs)
        )

        # Name frequencies predict how many unrelated pairs have identical names. The count for similar names is fitted.
        similar_pairs = (pair_counts * (1 - match_prob - relative_prob))[
            is_one_edit
        ].sum() + 1
        mean_namesakes = (weights @ namesakes + 1e-9) / (weights.sum() + 1e-9)
        unrelated_score = (
            namesakes
            * np.where(is_one_edit, similar_pairs / mean_namesakes, client_count / 2)
            * likelihood(u_probs)
        )

        total_score = match_score + relative_score + unrelated_score
        prev_match_prob = match_prob
        match_prob = match_score / total_score
        relative_prob = relative_score / total_score
        if np.allclose(prev_match_prob, match_prob, rtol=0, atol=1e-9):
            break
    return match_prob
