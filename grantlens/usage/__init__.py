"""Compare granted access with actual usage to find dormant access, excess grants and unexplained use."""
