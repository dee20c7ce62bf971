"""DataFrame-to-DataFrame operators of the forecast pipeline and its reports."""
