"""Identity resolution: diagnose failed joins on e-mail domain and find the missing matches."""
