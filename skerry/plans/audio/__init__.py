"""Publishing, validation and reassembly of audio sent in numbered chunks."""
