"""Thresholds and weights for the churn score."""

from __future__ import annotations

from dataclasses import dataclass

# Labels are in Portuguese for the customer success team: high, medium and low risk; "sinal" means signal.
HIGH, MEDIUM, LOW = LEVELS = ("Alto", "Medio", "Baixo")
SIGNALS = ("sinal_engajamento", "sinal_suporte", "sinal_contrato", "sinal_crm")

Tiers = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class ScoringRules:
    """Scoring configuration. Tiers are ``(threshold, points)`` pairs; only the first matching tier applies."""

    live_statuses: tuple[str, ...] = ("Active", "At Risk")

    # Engagement: no recent events, or an event count below a percentage of the previous period's.
    usage_days: int = 30
    silent_points: int = 30
    usage_below_percent: Tiers = ((50, 25), (75, 15))

    # Support: minimum counts of open critical tickets and of recent tickets that were reopened.
    critical_priorities: tuple[str, ...] = ("Critical", "High")
    open_statuses: tuple[str, ...] = ("Open", "In Progress")
    critical_at_least: Tiers = ((3, 25), (1, 15))
    reopened_days: int = 30
    reopened_at_least: Tiers = ((2, 5), (1, 3))
    satisfaction_days: int = 90

    # Contracts: each flag counts once per account.
    overdue_points: int = 15
    expiry_days: int = 30
    expiring_points: int = 10
    not_renewed_points: int = 10

    # CRM: a health score below a threshold, and an NPS that is missing or at or below a threshold.
    health_below: Tiers = ((30, 15), (50, 10), (70, 5))
    no_nps_points: int = 5
    nps_at_most: Tiers = ((3, 10), (6, 5))

    max_score: int = 100
    high_from: int = 60
    medium_from: int = 35


DEFAULT_RULES = ScoringRules()
