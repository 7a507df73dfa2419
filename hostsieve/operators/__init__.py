"""DataFrame-to-DataFrame operators, independent of where their input is stored."""
