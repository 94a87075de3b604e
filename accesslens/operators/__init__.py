"""DataFrame operators over raw and clean logs: cleaning, filters, reports, rankings, profiles."""
