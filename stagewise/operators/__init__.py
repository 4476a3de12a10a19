"""DataFrame operators of the load pipeline and of staging analytics."""
