"""DataFrame-to-DataFrame transformations. They do not reference storage paths, and dates are passed as arguments."""
