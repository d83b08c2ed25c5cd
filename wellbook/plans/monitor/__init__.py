"""Monitor sources for new and revised months. The monitor is advisory and never accepts a month."""
