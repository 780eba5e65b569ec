"""Entity resolution for listings that describe the same brewery or business under different ids."""
