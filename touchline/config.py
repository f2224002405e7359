"""Constants of the forecasting and reporting formulas, held in one place."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastConfig:
    """Weights, priors and bounds of the match forecast.

    The prior is the typical share of home wins, draws and away wins; the
    blend weights say how much head-to-head history, current form, recent
    matches and home advantage contribute.
    """

    # Prior probabilities of home win, draw and away win.
    prior_home: float = 0.45
    prior_draw: float = 0.25
    prior_away: float = 0.30
    # Blend weights: history, current form, recent matches, home advantage.
    weight_history: float = 0.2
    weight_current_form: float = 0.4
    weight_recent_matches: float = 0.25
    weight_home_advantage: float = 0.15
    # Number of newest matches used by the weighted form.
    form_matches: int = 5
    # Smoothing: form shift factor and the share kept from the blend.
    form_shift: float = 0.1
    keep_share: float = 0.7
    # Table form factor: rank divisor and form-string length divisor.
    rank_divisor: float = 20.0
    form_length: float = 5.0
    neutral_form_factor: float = 0.5
    # Bounds of the table-form adjusted probabilities.
    home_bonus: float = 0.1
    home_low: float = 0.20
    home_high: float = 0.60
    away_low: float = 0.15
    away_high: float = 0.50
    draw_low: float = 0.20
    draw_high: float = 0.40
    # Mean goals of a winner, a draw side and a loser.
    winner_goals: float = 1.6814053859
    draw_goals: float = 1.0668072013
    loser_goals: float = 0.2756890581


@dataclass(frozen=True)
class FeatureConfig:
    """Window sizes of the match features."""

    rolling_window: int = 5


@dataclass(frozen=True)
class PlayerConfig:
    """Player report settings."""

    history_entries: int = 5
    top_n: int = 10
    histogram_bins: int = 50
    # Reference instant for ages.
    as_of: str = "2025-01-01 00:00:00"
    seconds_per_year: float = 365.25 * 86400


FORECAST = ForecastConfig()
FEATURES = FeatureConfig()
PLAYERS = PlayerConfig()

# Feed freshness is measured against this naive instant unless told otherwise.
DEFAULT_FRESHNESS_AS_OF = "2025-06-01 00:00:00"

# Seed and held-out share of the train/test split.
SPLIT_SEED = 42
TEST_SHARE = 0.2
