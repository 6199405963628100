"""A linear-chain conditional random field (CRF) with the labels bad (0) and good (1).

See Lafferty, McCallum and Pereira, 2001. With two labels, each line's emission score and each
forward-backward message is a scalar: the log-odds of 'good'. Inference is vectorized across all
chains in a batch, one position at a time.
"""

from dataclasses import dataclass

import numpy as np

from pickmetrics.llm.line_features import BINS, FEATURES

# A line's emission score uses the features of the previous, current and next lines.
# The last bin is padding for a missing neighbour.
_WEIGHT_SHAPE = (3, len(FEATURES), BINS + 1)
# Weight scales for those three lines; a smaller scale means stronger regularization.
_WEIGHT_SCALES = np.array([0.3, 1.0, 0.3])[:, None, None]
# Without any evidence, a line is probably good.
_PRIOR_LOG_ODDS = 2.0


class LineChains:
    """Lines with their feature ``bins``, split into chains by ``offsets``.

    Attributes:
        active: Indices of the active feature weights, one column per line.
        strength: Per-line multiplier for those weights. Ratio features are noisy on short lines.
        later: Indices of the lines that have a predecessor in their chain.
    """

    def __init__(self, bins: np.ndarray, offsets: np.ndarray) -> None:
        self.offsets = offsets
        self.later = np.setdiff1d(np.arange(len(bins)), offsets)
        self.strength = ((bins[:, FEATURES.index("length")] + 1) / 7) ** 2

        window_bins = np.full((*_WEIGHT_SHAPE[:2], len(bins)), BINS, np.int16)
        window_bins[0][:, self.later] = bins[self.later - 1].T
        window_bins[1] = bins.T
        window_bins[2][:, self.later - 1] = bins[self.later].T
        weight_offsets = np.arange(0, np.prod(_WEIGHT_SHAPE), BINS + 1, dtype=np.int16)
        self.active = (
            window_bins.reshape(len(weight_offsets), len(bins))
            + weight_offsets[:, None]
        )


@dataclass(frozen=True)
class LineCRF:
    """CRF parameters: ``weights[window position, feature, bin]`` and ``transitions[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, chains: LineChains) -> np.ndarray:
        """Return each line's emission score for the 'good' label."""
        return _PRIOR_LOG_ODDS + chains.strength * self.weights.ravel()[
            chains.active
        ].sum(axis=0)

    def marginals(self, chains: LineChains) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's marginal probability of 'good' and the expected transition counts."""
        emissions = self.evidence(chains)
        offsets = chains.offsets
        lengths = np.diff(chains.offsets)
        forward = _propagate_messages(
            emissions, self.transitions, offsets[:-1], lengths, 1
        )
        backward = _propagate_messages(
            emissions, self.transitions.T, offsets[1:] - 1, lengths, -1
        )

        joint = np.repeat(self.transitions[:, :, None], len(chains.later), axis=2)
        joint[1, :] += forward[chains.later - 1]
        joint[:, 1] += backward[chains.later]
        joint = np.exp(joint - joint.max(axis=(0, 1)))
        prob_good = 0.5 + 0.5 * np.tanh((forward + backward - emissions) / 2)
        return prob_good, (joint / joint.sum(axis=(0, 1))).sum(axis=2)


def fit_crf(
    chains: LineChains, labels: np.ndarray, l2_penalty: float = 2.0, num_steps: int = 80
) -> LineCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the line labels.

    Weights are parameterized as deltas between adjacent bins, so a bin unseen in training behaves
    like the one below it. Optimization uses Rprop (Riedmiller and Braun, 1993): each parameter has
    its own step size, which grows while its gradient keeps its sign and shrinks when the sign
    flips. With empty input, all weights stay 0.
    """
    cumsum_matrix = np.eye(BINS + 1)
    cumsum_matrix[:BINS, :BINS] = np.triu(np.ones((BINS, BINS)))

    def build_crf(params: np.ndarray) -> LineCRF:
        weights = _WEIGHT_SCALES * params[:-4].reshape(_WEIGHT_SHAPE) @ cumsum_matrix
        return LineCRF(weights, params[-4:].reshape(2, 2))

    num_weights = np.prod(_WEIGHT_SHAPE)
    observed = np.bincount(
        2 * labels[chains.later - 1] + labels[chains.later], minlength=4
    )
    params, signs, step_sizes = (
        np.zeros(num_weights + 4),
        np.zeros(num_weights + 4),
        np.full(num_weights + 4, 0.02),
    )
    for _ in range(num_steps):
        prob_good, expected = build_crf(params).marginals(chains)
        errors = (labels - prob_good) * chains.strength
        weight_grad = sum(
            np.bincount(row, errors, num_weights) for row in chains.active
        )
        delta_grad = (
            _WEIGHT_SCALES * weight_grad.reshape(_WEIGHT_SHAPE) @ cumsum_matrix.T
        )
        gradient = (
            np.concatenate([delta_grad.ravel(), observed - expected.ravel()])
            - l2_penalty * params
        )
        agreement = gradient * signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        signs = np.where(agreement < 0, 0, np.sign(gradient))
        params = params + step_sizes * signs
    return build_crf(params)


def _propagate_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return each line's log-odds given itself and the lines before it in the pass direction."""
    log_odds = emissions.copy()
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
    for step in range(1, lengths.max(initial=0)):
        starts = starts[lengths > step]
        lengths = lengths[lengths > step]
        indices = starts + direction * step
        prev_log_odds = log_odds[indices - direction]
        log_odds[indices] += np.logaddexp(bad_to_good, prev_log_odds + good_to_good)
        log_odds[indices] -= np.logaddexp(bad_to_bad, prev_log_odds + good_to_bad)
    return log_odds
