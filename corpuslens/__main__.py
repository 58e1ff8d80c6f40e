from corpuslens.cli import main

main()
