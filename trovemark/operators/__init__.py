"""DataFrame operators shared across jobs, designed so that a hot key cannot overload one task."""
