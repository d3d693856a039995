"""Plans: dashboard pages, published result tables and runnable jobs."""
