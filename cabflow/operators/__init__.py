"""DataFrame-to-DataFrame operators over canonical trips."""
