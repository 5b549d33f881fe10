"""Disable Hypothesis timing checks: property-based tests verify correctness and must not flake on a busy machine."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")
