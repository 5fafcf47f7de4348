"""DataFrame operators of the monitor: cleaning, windows, rules, forest, verdicts, alerts."""
