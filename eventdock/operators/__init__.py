"""DataFrame transformations shared by loads, reports and models."""
