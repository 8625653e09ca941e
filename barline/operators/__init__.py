"""DataFrame operators over daily bars, calendars, panels and forecasts."""
